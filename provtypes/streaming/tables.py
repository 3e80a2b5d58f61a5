"""Streaming loads of delivered graph tables and of the label manifest.

Both read a folder that receives Parquet files of delivered rows, in
arrival order, and keep their progress in a checkpoint folder, so a stopped
query resumes where it left off and a replayed micro-batch never adds rows
twice.

* :func:`start_row_ingest` drops redelivered rows by their row id across
  the whole stream (a repeat may arrive any time later, so the state keeps
  every id seen; it is spread over the state store partitions and should use
  the RocksDB provider at scale) and appends first deliveries to a Parquet
  table through the exactly-once file sink.
* :func:`start_label_updates` logs the manifest rows of each micro-batch and
  the current label of every file they name (latest ``listed_at``, ties: greatest
  label; an older row arriving late never wins); :func:`current_labels` reads
  the table back.  It keeps no streaming state, whose commits would take far
  longer than the merge itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from provtypes.operators.labels import strip_json
from provtypes.streaming import changelog

EDGE_SCHEMA = (
    "erow_id BIGINT, dataset STRING, graph_id STRING, edge_seq BIGINT, src STRING, dst STRING, "
    "rel STRING, prov_type STRING, at TIMESTAMP, loaded_at TIMESTAMP"
)
VERTEX_SCHEMA = (
    "vrow_id BIGINT, dataset STRING, graph_id STRING, v_seq BIGINT, vertex_id STRING, type STRING, "
    "primitive_type STRING, started_at TIMESTAMP, ended_at TIMESTAMP, vote_value INT, loaded_at TIMESTAMP"
)
LABEL_SCHEMA = "graph_file STRING, dataset STRING, label STRING, listed_at TIMESTAMP"
#: Size of the files that one batch of a stream reads at most.
BATCH_BYTES = 1 << 30
LABEL_KEYS = ["dataset", "graph_file"]
LABEL_COLUMNS = ["dataset", "graph_file", "graph_id", "label", "versions"]


def read_arrivals(spark: SparkSession, source_dir: str, schema: str, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Stream of the Parquet files arriving in ``source_dir``, oldest first.  A batch
    takes as many waiting files as ``bytes_per_trigger`` allows: each batch commits
    the whole streaming state, which costs far more than reading a small file."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def start_row_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    row_id: str = "erow_id",
    schema: str = EDGE_SCHEMA,
    available_now: bool = True,
) -> StreamingQuery:
    """Load delivered rows into ``table_dir``, each row id exactly once."""
    rows = read_arrivals(spark, source_dir, schema).dropDuplicates([row_id])
    w = rows.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.outputMode("append").start()


def loaded_rows(spark: SparkSession, table_dir: str, schema: str = EDGE_SCHEMA) -> DataFrame:
    """The rows loaded so far by :func:`start_row_ingest`."""
    return spark.read.schema(schema).parquet(table_dir)


def label_state(manifest: DataFrame) -> DataFrame:
    """The current label per file of manifest rows."""
    distinct_rows = manifest.dropDuplicates(["dataset", "graph_file", "label", "listed_at"])
    return distinct_rows.groupBy(*LABEL_KEYS).agg(
        F.max(F.struct("listed_at", "label")).alias("last"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "dataset",
        "graph_file",
        strip_json(F.col("graph_file")).alias("graph_id"),
        F.col("last.label").alias("label"),
        "versions",
    )


def start_label_updates(
    spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the label table in ``log_dir`` from arriving manifest files."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, log_dir, "manifest", batch_id)
        listed = changelog.read_log(batch.sparkSession, log_dir, "manifest", LABEL_SCHEMA).where(F.col(changelog.BATCH) <= batch_id)
        changed = listed.where(F.col(changelog.BATCH) == batch_id).select(*LABEL_KEYS).distinct().toDF("_dataset", "_file")
        named = F.col("dataset").eqNullSafe(F.col("_dataset")) & F.col("graph_file").eqNullSafe(F.col("_file"))
        changelog.write_batch(label_state(listed.join(changed, named, "left_semi")).select(*LABEL_COLUMNS), log_dir, "labels", batch_id)

    rows = read_arrivals(spark, source_dir, LABEL_SCHEMA)
    w = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_labels(spark: SparkSession, log_dir: str) -> DataFrame:
    """The label table: one row per (dataset, graph_file), as of the last batch."""
    log = changelog.read_log(
        spark, log_dir, "labels", "dataset STRING, graph_file STRING, graph_id STRING, label STRING, versions BIGINT"
    )
    if log is None:
        return spark.createDataFrame([], "dataset STRING, graph_file STRING, graph_id STRING, label STRING, versions BIGINT")
    return changelog.latest(log, LABEL_KEYS).select(*LABEL_COLUMNS)
