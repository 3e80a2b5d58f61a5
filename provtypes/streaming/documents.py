"""Streaming ingest of arriving PROV documents, with optional feature upsert.

Deliveries arrive as Parquet files of ``prov_docs`` rows.  Each micro-batch
(``foreachBatch``):

1. picks the latest delivery of every file inside the batch;
2. keeps those newer (``arrived_at``, then ``doc_row``) than the file's
   current version from earlier batches, read from the change log;
3. parses them with the same column expressions as the bulk ingest;
4. logs the new versions (accepted or not), the records of accepted ones,
   the quarantined ones and, with ``features=True``, the NP and P feature
   rows of levels 0..2 of their graphs.

Every log write of a batch overwrites that batch's folder, so replays after
a stop or a lost executor are idempotent, and the checkpoint folder records
which files are done.  The current records (or features) are those of each
file's winning version; a file whose latest delivery was rejected has
none, and a redelivery with an identical body yields identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from provtypes.operators import features as feat
from provtypes.operators.lineage import temporary_tables
from provtypes.sources import provdocs
from provtypes.streaming import changelog
from provtypes.streaming.tables import BATCH_BYTES, read_arrivals

DOC_SCHEMA = "doc_row BIGINT, dataset STRING, file_name STRING, format STRING, body STRING, arrived_at TIMESTAMP"
FILE = ["dataset", "file_name"]
VERSION_SCHEMA = "dataset STRING, file_name STRING, graph_id STRING, arrived_at TIMESTAMP, doc_row BIGINT, accepted BOOLEAN"
RECORD_SCHEMA = (
    "doc_row BIGINT, dataset STRING, graph_id STRING, rec_seq INT, kind STRING, args ARRAY<STRING>, prov_type STRING"
)
FEATURE_SCHEMA = "doc_row BIGINT, dataset STRING, graph_id STRING, variant STRING, level INT, feature STRING, n BIGINT"
QUARANTINE_SCHEMA = "doc_row BIGINT, dataset STRING, file_name STRING, reason STRING"


def _current_versions(spark: SparkSession, log_dir: str, before_batch: int) -> DataFrame | None:
    log = changelog.read_log(spark, log_dir, "versions", VERSION_SCHEMA)
    if log is None:
        return None
    return log.where(F.col(changelog.BATCH) < before_batch).groupBy(*FILE).agg(
        F.max(F.struct("arrived_at", "doc_row")).alias("current")
    )


def process_batch(batch: DataFrame, batch_id: int, log_dir: str, features: bool = False) -> None:
    """Handle one micro-batch of deliveries (see the module docstring); its
    intermediate tables are removed at the end."""
    with temporary_tables(batch.sparkSession):
        _log_batch(batch, batch_id, log_dir, features)


def _log_batch(batch: DataFrame, batch_id: int, log_dir: str, features: bool) -> None:
    spark = batch.sparkSession
    candidates = provdocs.latest_deliveries(batch)
    current = _current_versions(spark, log_dir, batch_id)
    if current is not None:
        candidates = candidates.join(current, FILE, "left").where(
            F.col("current").isNull() | (F.struct("arrived_at", "doc_row") > F.col("current"))
        ).drop("current")
    parsed = provdocs.parse_documents(candidates).drop("body").persist()
    try:
        changelog.write_batch(
            parsed.select(*FILE, "graph_id", "arrived_at", "doc_row", F.col("reason").isNull().alias("accepted")),
            log_dir, "versions", batch_id,
        )
        changelog.write_batch(provdocs.quarantine_of(parsed), log_dir, "quarantine", batch_id)
        records = provdocs.records_of(parsed, "doc_row")
        changelog.write_batch(records, log_dir, "records", batch_id)
        if features:
            logged = changelog.read_log(spark, log_dir, "records", RECORD_SCHEMA).where(
                F.col(changelog.BATCH) == batch_id
            ).drop(changelog.BATCH)
            gt = provdocs.graph_tables(logged)
            rows = feat.features_by_variant(gt, 2)
            owner = logged.select("dataset", "graph_id", "doc_row").distinct()
            changelog.write_batch(rows.join(owner, ["dataset", "graph_id"], "inner"), log_dir, "features", batch_id)
    finally:
        parsed.unpersist()


def start(
    spark: SparkSession,
    source_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    features: bool = False,
    bytes_per_trigger: int = BATCH_BYTES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the document stream over ``source_dir``."""
    docs = read_arrivals(spark, source_dir, DOC_SCHEMA, bytes_per_trigger)
    w = docs.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda b, i: process_batch(b, i, log_dir, features)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def winners(spark: SparkSession, log_dir: str) -> DataFrame | None:
    """The current version of every file: its latest logged delivery."""
    log = changelog.read_log(spark, log_dir, "versions", VERSION_SCHEMA)
    if log is None:
        return None
    return log.groupBy(*FILE).agg(
        F.max_by(F.struct("doc_row", "accepted"), F.struct("arrived_at", "doc_row")).alias("w")
    ).select(*FILE, "w.doc_row", "w.accepted")


def _current(spark: SparkSession, log_dir: str, table: str, schema: str, columns: list[str]) -> DataFrame:
    w = winners(spark, log_dir)
    log = changelog.read_log(spark, log_dir, table, schema)
    if w is None or log is None:
        return spark.createDataFrame([], ", ".join(s for s in schema.split(", ") if s.split(" ")[0] in columns))
    accepted = w.where("accepted").select("doc_row")
    return log.join(accepted, "doc_row", "left_semi").select(*columns)


def current_records(spark: SparkSession, log_dir: str) -> DataFrame:
    """Records of every file's current accepted version."""
    return _current(spark, log_dir, "records", RECORD_SCHEMA, provdocs.RECORD_COLUMNS)


def current_features(spark: SparkSession, log_dir: str) -> DataFrame:
    """NP and P features of levels 0..2 of every file's current accepted version."""
    cols = ["dataset", "graph_id", "variant", "level", "feature", "n"]
    return _current(spark, log_dir, "features", FEATURE_SCHEMA, cols)


def current_quarantine(spark: SparkSession, log_dir: str) -> DataFrame:
    """Rejected deliveries that are the current version of their file."""
    w = winners(spark, log_dir)
    log = changelog.read_log(spark, log_dir, "quarantine", QUARANTINE_SCHEMA)
    if w is None or log is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return log.join(w.where(~F.col("accepted")).select("doc_row"), "doc_row", "left_semi").select(
        "doc_row", "dataset", "file_name", "reason"
    )
