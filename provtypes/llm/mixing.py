"""Mixing sources to target weights by systematic sampling.

Every source has a weight and so a share of the mix.  Within a source the
documents stand in a line, roughly by size; each is expected
``target / source size`` times.  The running sum of these expectations plus one
random offset is cut at the whole numbers: a document is taken once for every
whole number its own step crosses.  Because neighbours in the line have similar
sizes, the words taken from a source stay within about one document of its
target.

The line is never sorted in one task: documents are ranked inside small
buckets (source, size class, salt) and the bucket counts are summed up before
them, so a source that holds most rows spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provtypes.llm.rows import carried, restored
from provtypes.operators.lineage import materialise

#: Rows that one bucket should hold at most on average.
BUCKET_ROWS = 50_000


def cycled_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """``sizes`` (a row for each source, with column ``source``) with a column
    ``weight``: 1, 2, ..., ``cycle`` in turn by source name, null last."""
    # one row for each source: small enough for one task
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Adds ``target`` to a table ``source, source_size, weight``.

    The targets share the sum of all sizes in proportion to the weights, but
    none exceeds ``most`` times its source's size; the excess goes to the other
    sources by weight, until none is above.  Sources ordered by the level at
    which they are exhausted make that one pass: those before the first source
    that is not exhausted give all they have, the others share the rest.  A
    source of size 0, or with weight 0 or null, has target 0."""
    gives = F.when(F.col("weight") > 0, F.col("source_size") * F.lit(most)).otherwise(0.0)
    weighs = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    every = Window.partitionBy()
    order = Window.orderBy(F.col("_full_at"), F.col("source").asc_nulls_last())
    upward = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("_gives", gives)
        .withColumn("_weighs", weighs)
        .withColumn("_full_at", F.when(F.col("_weighs") > 0, F.col("_gives") / F.col("_weighs")).otherwise(-1.0))
        .withColumn("_rest", F.sum("source_size").over(every) - F.coalesce(F.sum("_gives").over(upward), F.lit(0.0)))
        .withColumn("_left", F.sum("_weighs").over(onward))
        .withColumn("_level", F.when(F.col("_left") > 0, F.col("_rest") / F.col("_left")).otherwise(0.0))
        .withColumn("_share", F.max(F.when(F.col("_full_at") >= F.col("_level"), F.col("_level"))).over(every))
        .withColumn("target", F.least(F.col("_gives"), F.coalesce(F.col("_share") * F.col("_weighs"), F.col("_gives"))))
        .drop("_gives", "_weighs", "_full_at", "_rest", "_left", "_level", "_share")
    )


def systematic_copies(docs: DataFrame, targets: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size", seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the number of
    times the mix takes the row.

    ``targets`` has a row for each source: ``source, source_size, n_rows,
    target``.  The result depends only on the rows and ``seed``.  Null sources
    form a source of their own; rows that are equal in key and size may swap
    places, which changes no count of the result."""
    stats = targets.select(
        F.col("source").alias("_source"), "source_size", "target",
        F.ceil(F.col("n_rows") / BUCKET_ROWS).cast("int").alias("_salts"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_each"),
        # a multiple of 2^-20, so that adding it to a rank is exact
        (F.pmod(F.xxhash64(F.coalesce(F.col("source"), F.lit("")), F.lit(seed)), F.lit(1 << 20)) / (1 << 20)).alias("_offset"),
    )
    placed = (
        carried(docs, source=F.col(source), key=F.col(key), size=F.coalesce(F.col(size), F.lit(0)))
        .join(stats, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_class", F.floor(F.log2(F.col("size") + F.lit(1.0)) * 4).cast("int"))
        .withColumn("_salt", F.pmod(F.xxhash64("key", "size"), F.col("_salts")).cast("int"))
    )
    bucket = ["_source", "_class", "_salt"]
    before = Window.partitionBy("_source").orderBy("_class", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        placed.groupBy(*bucket).agg(F.count("*").alias("_n"))
        .select(*(F.col(c).alias(f"{c}2") for c in bucket), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    rank = F.row_number().over(Window.partitionBy(*bucket).orderBy("size", "key")) + F.col("_before")

    def crossed(rank: Column) -> Column:
        return F.floor(rank * F.col("_each") + F.col("_offset"))

    same = [F.col(c).eqNullSafe(F.col(f"{c}2")) for c in bucket]
    return (
        placed.join(counts, same)
        .withColumn("_rank", rank)
        .withColumn("copies", crossed(F.col("_rank")) - crossed(F.col("_rank") - 1))
        .select(restored(docs, "source_size", "target", "copies"))
    )


def source_sizes(docs: DataFrame, source: str = "source", size: str = "size") -> DataFrame:
    """``source, source_size, n_rows`` of every source, null included."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("source_size"), F.count("*").alias("n_rows"))


def mixed(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` as the mix with cycled weights takes them: each row as often as
    its copies say.  ``size``: the size of a row, a whole number."""
    own = carried(docs, key=F.col(key), source=F.col(source), size=size)
    targets = materialise(source_targets(cycled_weights(source_sizes(own))), "source-targets")
    taken = systematic_copies(own, targets, "key", seed=seed).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.expr("sequence(1, cast(copies as int))"))).select(restored(docs))
