"""Readers for the Parquet tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; columns are pruned and filters pushed
    into the scan by Spark when the plan only needs part of the table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
