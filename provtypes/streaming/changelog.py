"""A change log written by streaming micro-batches.

Each micro-batch writes its rows to ``<log>/<table>/batch_id=<id>`` with
overwrite, so a batch that is replayed after a failure or restart replaces
its own earlier attempt instead of adding to it: the log holds every batch
exactly once.  Readers take, per key, the row of the highest batch id, so a
table is current without rewriting earlier batches; :func:`compact` folds
the log into one snapshot when it has grown long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def table_path(log_dir: str, table: str) -> str:
    return os.path.join(log_dir, table)


def write_batch(df: DataFrame, log_dir: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows of ``table``; a replay of the same batch overwrites them."""
    path = os.path.join(table_path(log_dir, table), f"{BATCH}={batch_id}")
    df.write.mode("overwrite").parquet(path)


def exists(spark: SparkSession, log_dir: str, table: str) -> bool:
    path = table_path(log_dir, table)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_log(spark: SparkSession, log_dir: str, table: str, schema: str | None = None) -> DataFrame | None:
    """All logged rows of ``table`` with their ``batch_id``, or ``None`` before the first batch."""
    if not exists(spark, log_dir, table):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} BIGINT")
    return reader.option("basePath", table_path(log_dir, table)).parquet(table_path(log_dir, table))


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the row of the highest batch id (the current version)."""
    cols = [c for c in log.columns if c not in keys and c != BATCH]
    last = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("r"))
    return last.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def compact(spark: SparkSession, log_dir: str, table: str, keys: list[str], out_dir: str) -> str:
    """Write the current version of every key of ``table`` as one snapshot."""
    log = read_log(spark, log_dir, table)
    if log is None:
        raise ValueError(f"no batches logged for {table}")
    latest(log, keys).write.mode("errorifexists").parquet(out_dir)
    return out_dir
