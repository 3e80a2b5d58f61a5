"""Carrying whole rows through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def carried(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` as one column ``row``, and the given columns beside it, so that
    an operator's own names cannot clash with those of ``docs``."""
    return docs.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items()))


def restored(docs: DataFrame, *added: str) -> list[Column]:
    """The columns of ``docs`` from ``row``, then the added ones, which take the
    place of columns of the same name."""
    taken = {a.lower() for a in added}
    return [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in taken] + [F.col(a) for a in added]
