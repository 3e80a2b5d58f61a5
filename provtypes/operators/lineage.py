"""Cutting the lineage of iterative plans.

Loops that feed a DataFrame back into itself grow their logical plan every
round, and tables that many later steps read (the cleaned vertex and edge
tables) would otherwise be derived again by every step.  When the session names a reliable checkpoint folder (the setting
``spark.checkpoint.dir``, shared by the cluster) each round is written there
with :meth:`DataFrame.checkpoint`, so a lost executor never forces a
recomputation from the first round.  Without such a folder the round is
cached instead; Spark then recomputes lost blocks from the lineage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# the tables written inside :func:`temporary_tables`, and the cached ones
_written: ContextVar[list | None] = ContextVar("written", default=None)


def checkpoint_dir(df: DataFrame) -> str | None:
    """The checkpoint folder of the session of ``df``, or ``None``."""
    spark = df.sparkSession
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def new_folder(df: DataFrame, name: str) -> str:
    """A new folder below the checkpoint folder, for files that all executors must
    reach; an error without such a folder."""
    base = checkpoint_dir(df)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and return a DataFrame with a short plan: a table
    written once to the checkpoint folder (one computation, unlike an eager
    RDD checkpoint, which computes the data again to save it), or a cached
    copy without such a folder."""
    return materialise(df, "round")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint folder and
    read it back, so later steps scan it (with column pruning) instead of
    deriving it again; cached instead when the session names no folder."""
    base, written = checkpoint_dir(df), _written.get()
    if not base:
        cached = df.cache()
        if written is not None:
            written.append(cached)
        return cached
    path = os.path.join(base, f"table-{name}-{uuid.uuid4().hex}")
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes, at its end, the tables that :func:`materialise` wrote inside it;
    for jobs whose results are written before they return.  It must surround the
    calls in the same thread."""
    written: list = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        for table in written:
            if isinstance(table, DataFrame):
                table.unpersist()
            else:
                path = spark._jvm.org.apache.hadoop.fs.Path(table)
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
