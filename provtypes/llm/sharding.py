"""Sharding a corpus by K-d tree partitioning.

The rows are split again and again: each part along the metadata dimension in
which it is widest, at the weighted median, until the parts reach the target
size.  So a shard holds documents that are alike in their metadata, and all
shards weigh nearly the same.

A median is found on the cluster by refinement: the part is cut into 256 bins,
the bin that holds the median into 256 more, and so on until an edge between
bins is near enough.  The driver sees a few numbers for each part, never rows.
Coordinates end in a hash of the text and then of the key: rows that tie in a
dimension can still be split, and copies of a text are parted only where the
sizes leave no other way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits of a coordinate: value, hash of the text, hash of the key.
VALUE, TEXT, KEY = 31, 16, 15
BITS = VALUE + TEXT + KEY
#: A cut may miss its median by this share of a shard's target size.
TOLERANCE = 0.004
SLOT_ROWS = 50_000


@dataclass
class Part:
    """A part still to be cut: ``shards`` go into it, from number ``first``."""

    node: int
    first: int
    shards: int
    weight: int
    dim: int = 0
    shift: int = BITS  # bits of the range that holds the median
    fine: int = BITS - 8  # bits of one bin in it
    start: int = 0  # first coordinate of the range that holds the median
    below: int = 0  # weight before it
    cut: int | None = None
    cut_weight: int = 0


@dataclass
class KdTree:
    """The cuts of each level: (node, dimension, first coordinate of the right
    side), and the shard of each leaf."""

    dims: list[Column]
    levels: list[list[tuple[int, int, int]]] = field(default_factory=list)
    leaves: dict[int, int] = field(default_factory=dict)

    def assign(self, rows: DataFrame) -> DataFrame:
        """``rows`` with column ``shard``, which takes the place of one they had; no
        shuffle, one small table a level.  Repeated rows share a shard, and an empty
        table stays empty."""
        at = rows.withColumn("_node", F.lit(1)).withColumn("_at", F.array(*self.dims)).drop("shard")
        for cuts in self.levels:
            at = _step(at, cuts)
        leaves = small_table(rows.sparkSession, ["_node", "shard"], list(self.leaves.items()))
        return at.join(leaves, "_node").withColumn("shard", F.col("shard").cast("int")).drop("_node", "_at")


def small_table(spark: SparkSession, names: list[str], rows: list[tuple]) -> DataFrame:
    """A table of a few rows that lives in the plan, for a broadcast."""
    return F.broadcast(spark.createDataFrame(pa.table(dict(zip(names, map(list, zip(*rows)))))))


def _step(rows: DataFrame, cuts: list[tuple[int, int, int]]) -> DataFrame:
    """One level down; the table of cuts has a row for each part, so at most as
    many as there are shards."""
    small = small_table(rows.sparkSession, ["_node", "_dim", "_cut"], cuts)
    right = (F.col("_at")[F.col("_dim").cast("int")] >= F.col("_cut")).cast("int")
    node = F.when(F.col("_dim").isNull(), F.col("_node")).otherwise(F.col("_node") * 2 + right)
    return rows.join(small, "_node", "left").withColumn("_node", node).drop("_dim", "_cut")


def name_coordinate(name: Column) -> Column:
    """A number that orders strings by their first four bytes."""
    return F.coalesce(F.conv(F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), 1, 4)), 8, "0"), 16, 10).cast("double"), F.lit(0.0))


def kd_tree(rows: DataFrame, dims: list[Column], weight: Column, text: Column, key: Column, shards: int | None = None, target: int | None = None) -> KdTree:
    """The tree over ``rows`` for ``shards`` parts, or for parts of ``target``
    weight.  ``dims`` are numeric; null stands before all numbers.  ``text``
    keeps equal rows together, ``key`` parts them where need be.

    ``rows`` is read a few times for each level, so hand in a narrow table."""
    numbers = [F.coalesce(d.cast("double"), F.lit(float("-inf"))) for d in dims]
    real = [F.when(n > float("-inf"), n) for n in numbers]
    seen = rows.agg(F.sum(weight), *(f(r) for r in real for f in (F.min, F.max))).first()
    total, ranges = seen[0] or 0, [(seen[i] or 0.0, seen[i + 1] or 0.0) for i in range(1, len(seen), 2)]
    shards = shards or max(1, -(-total // target))
    ties = F.pmod(F.xxhash64(text), F.lit(1 << TEXT)) * (1 << KEY) + F.pmod(F.xxhash64(key), F.lit(1 << KEY))
    most = (1 << VALUE) - 1
    at = [
        F.greatest(F.lit(0), F.least(F.lit(most), F.floor((n - low) / (high - low or 1.0) * (most - 1)) + 1)) * (1 << TEXT + KEY) + ties
        for n, (low, high) in zip(numbers, ranges)
    ]
    tree = KdTree(at)
    here = rows.select(weight.alias("_w"), F.lit(1).alias("_node"), F.array(*at).alias("_at"))
    parts = [Part(1, 0, shards, total)]
    while parts:
        tree.leaves |= {p.node: p.first for p in parts if p.shards == 1}
        parts = [p for p in parts if p.shards > 1]
        if not parts:
            break
        _choose_dims(here, parts, len(dims))
        _find_cuts(here, parts, total / shards * TOLERANCE)
        cuts = [(p.node, p.dim, p.cut) for p in parts]
        tree.levels.append(cuts)
        here = _step(here, cuts)
        parts = [
            half
            for p in parts
            for half in (
                Part(2 * p.node, p.first, p.shards // 2, p.cut_weight),
                Part(2 * p.node + 1, p.first + p.shards // 2, p.shards - p.shards // 2, p.weight - p.cut_weight),
            )
        ]
    return tree


def _choose_dims(here: DataFrame, parts: list[Part], dims: int) -> None:
    """The dimension in which each part is widest; the first of equals."""
    spread = [(F.max(F.col("_at")[i]) - F.min(F.col("_at")[i])).alias(f"d{i}") for i in range(dims)]
    widths = {r[0]: r[1:] for r in here.groupBy("_node").agg(*spread).collect()}  # a row for each part
    for p in parts:
        wide = [w >> TEXT + KEY for w in widths.get(p.node, [0] * dims)]
        p.dim = wide.index(max(wide))


def _find_cuts(here: DataFrame, parts: list[Part], tolerance: float) -> None:
    """Refines the range of each part's median, 8 bits at a time until a bin has
    few rows."""
    spark = here.sparkSession
    open_parts = list(parts)
    while open_parts:
        ranges = [(p.node, p.dim, p.start, p.shift, p.fine, float(p.weight * (p.shards // 2) / p.shards - p.below)) for p in open_parts]
        small = small_table(spark, ["_node", "_dim", "_start", "_shift", "_next", "_goal"], ranges)
        offset = F.col("_at")[F.col("_dim").cast("int")] - F.col("_start")
        bins = (
            here.join(small, "_node")
            .where((offset >= 0) & (F.expr("shiftright(_at[int(_dim)] - _start, int(_shift))") == 0))
            .groupBy("_node", "_goal", F.expr("shiftright(_at[int(_dim)] - _start, int(_next))").alias("bin"))
            .agg(F.sum("_w").alias("w"), F.count("*").alias("n"))
        )
        # at most 256 rows for each part
        upto = F.sum("w").over(Window.partitionBy("_node").orderBy("bin"))
        last = Window.partitionBy("_node").orderBy(F.desc("bin"))
        found = (
            bins.withColumn("upto", upto)
            .withColumn("last", F.row_number().over(last) == 1)
            .where((F.col("upto") >= F.col("_goal")) | F.col("last"))
            .groupBy("_node").agg(F.min(F.struct("bin", "w", "n", "upto")).alias("x")).select("_node", "x.*").collect()
        )
        by_node = {r["_node"]: r for r in found}
        still = []
        for p, (*_, after, goal) in zip(open_parts, ranges):
            r = by_node.get(p.node)
            if r is None:  # an empty part
                p.cut, p.cut_weight = p.start, p.below
                continue
            left, right = r["upto"] - r["w"], r["upto"]
            near = min((left, r["bin"]), (right, r["bin"] + 1), key=lambda x: abs(x[0] - goal))
            if abs(near[0] - goal) <= tolerance or after == 0 or r["n"] == 1:
                p.cut, p.cut_weight = p.start + (near[1] << after), p.below + near[0]
            else:
                p.start, p.below, p.shift = p.start + (r["bin"] << after), p.below + left, after
                p.fine = 0 if r["n"] <= 256 else max(0, after - 8)  # few rows: each a bin of its own
                still.append(p)
        open_parts = still


def with_slots(rows: DataFrame, key: str, per_shard: int) -> DataFrame:
    """``rows`` (with column ``shard``) and ``slot``, counting from 0 without
    gaps inside each shard.  ``per_shard``: about how many rows a shard has.
    Rows are numbered in buckets, so that no task holds a whole shard."""
    buckets = max(1, -(-per_shard // SLOT_ROWS))
    placed = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        placed.groupBy("shard", "_bucket").agg(F.count("*").alias("n"))
        .select("shard", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    )
    own = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(key)) - 1
    return placed.join(counts, ["shard", "_bucket"]).withColumn("slot", own + F.col("_before")).drop("_bucket", "_before")
