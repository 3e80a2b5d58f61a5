"""Feature vectors: per-graph counts of k-types, and corpus views of them.

The long form ``(dataset, graph_id, level, feature, n)`` is the primary
output; the map form (one ``MAP<STRING,BIGINT>`` per graph) and the wide
matrix (one column per vocabulary feature) are derived from it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provtypes.operators import ktypes, packed
from provtypes.operators.graph import GRAPH, GraphTables
from provtypes.operators.lineage import materialise

LONG_COLUMNS = ["dataset", "graph_id", "level", "feature", "n"]


def _count_level(per_vertex: DataFrame, level: int) -> DataFrame:
    return (
        per_vertex.groupBy(*GRAPH, "feature")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(*GRAPH, F.lit(level).alias("level"), "feature", "n")
    )


def _variant_levels(
    gt: GraphTables, variant: str, max_level: int, order: str, steps: list[DataFrame] | None
) -> DataFrame:
    parts = [ktypes.zero_types(gt, variant).select(*GRAPH, F.lit(0).alias("level"), "feature", "n")]
    if max_level >= 1:
        parts.append(_count_level(ktypes.large_graph_one_types(gt, variant, order), 1))
    for k in range(2, max_level + 1):
        parts.append(_count_level(ktypes.render_walk_types(steps[k - 1], variant, order), k))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*LONG_COLUMNS)


def _walk_steps(gt: GraphTables, max_level: int) -> list[DataFrame] | None:
    if max_level < 2:
        return None
    return ktypes.walk_type_steps(gt, max_level, materialise_steps=True)


def _features(gt: GraphTables, variants: tuple[str, ...], max_level: int, order: str) -> DataFrame:
    """Features of both kinds of graphs: those that a task can hold one by one,
    and larger ones by joins, if there are any."""
    ktypes.check(variants, order)
    if max_level < 0:
        raise ValueError("max_level must not be negative")
    rest, split = packed.split(gt, packed.large_graphs(gt))
    found = packed.features(rest, variants, max_level, order)
    if split is None:
        return found
    steps = _walk_steps(split, max_level)
    for variant in variants:
        own = _variant_levels(split, variant, max_level, order, steps).withColumn("variant", F.lit(variant))
        found = found.unionByName(own)
    return found


def graph_features(
    gt: GraphTables, variant: str = "NP", max_level: int = 2, order: str = "seq"
) -> DataFrame:
    """Feature counts of levels 0..max_level per graph, long form.

    Level 0 counts vertex rows per type; level >= 1 counts vertices per key.
    ``max_level`` above 2 uses all sink-terminated walks (complete mode).
    """
    return _features(gt, (variant,), max_level, order).select(*LONG_COLUMNS)


def features_by_variant(gt: GraphTables, max_level: int = 2, order: str = "seq") -> DataFrame:
    """Both variants in one long table with a ``variant`` column."""
    return _features(gt, ktypes.VARIANTS, max_level, order).select(*GRAPH, "variant", "level", "feature", "n")


def vocabulary(features: DataFrame) -> DataFrame:
    """Per (dataset, variant, level, feature): graphs carrying it and the summed count."""
    return features.groupBy("dataset", "variant", "level", "feature").agg(
        F.count(F.lit(1)).alias("graphs"), F.sum("n").alias("total")
    )


def level_summary(features: DataFrame) -> DataFrame:
    """Per (dataset, variant, level): distinct features, summed counts, graphs."""
    return features.groupBy("dataset", "variant", "level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("feature").alias("distinct_features"),
        F.sum("n").alias("total_n"),
        F.countDistinct("graph_id").alias("graphs"),
    ).drop("rows")


def feature_map(features: DataFrame) -> DataFrame:
    """One sparse vector per (dataset, graph_id, variant): MAP feature -> n.

    The map is built from pairs sorted by feature text so equal vectors
    compare equal.  Keys of different levels never collide.
    """
    return features.groupBy(*GRAPH, "variant").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("feature", "n")))).alias("features")
    )


def label_counts(labelled: DataFrame) -> DataFrame:
    """Per (dataset, variant, label, feature): graphs with that label carrying the
    feature, their summed counts, and the number of graphs with the label."""
    per_label = labelled.groupBy("dataset", "variant", "label").agg(
        F.count(F.lit(1)).alias("label_graphs")
    )
    cells = (
        labelled.select("dataset", "variant", "label", F.explode("features").alias("feature", "n"))
        .groupBy("dataset", "variant", "label", "feature")
        .agg(F.count(F.lit(1)).alias("graphs"), F.sum("n").alias("total"))
    )
    return cells.join(per_label, ["dataset", "variant", "label"], "inner").select(
        "dataset", "variant", "label", "feature", "graphs", "total", "label_graphs"
    )


def level_ceiling(features: DataFrame, labels: DataFrame, max_level: int = 2) -> DataFrame:
    """The accuracy that no classifier can exceed with features up to a level.

    Labelled graphs of a dataset and variant with equal features and counts
    cannot be told apart, so at best all of them get their commonest label.
    ``labels`` holds ``dataset, graph_id, label``.  Per ``max_level`` from 0:
    labelled graphs, distinct ``structures``, graphs ``alone`` in theirs, the
    most that can be ``best_right`` and their share, ``ceiling``.
    """
    key = ["dataset", "variant", "max_level"]
    cells = F.array_sort(F.collect_list(F.struct("level", "feature", "n")))
    up_to = lambda m: F.sha2(F.to_json(F.filter("cells", lambda c: c["level"] <= m)), 256)
    structures = features.groupBy(*GRAPH, "variant").agg(cells.alias("cells")).select(
        *GRAPH, "variant", F.posexplode(F.array(*[up_to(m) for m in range(max_level + 1)])).alias("max_level", "structure")
    )
    by_label = structures.join(labels, GRAPH).groupBy(*key, "structure", "label").agg(F.count(F.lit(1)).alias("n"))
    by_structure = by_label.groupBy(*key, "structure").agg(F.sum("n").alias("n"), F.max("n").alias("best"))
    return by_structure.groupBy(*key).agg(
        F.sum("n").alias("graphs"),
        F.count(F.lit(1)).alias("structures"),
        F.count_if(F.col("n") == 1).alias("alone"),
        F.sum("best").alias("best_right"),
    ).withColumn("ceiling", F.col("best_right") / F.col("graphs"))


def vocabulary_growth(features: DataFrame, arrivals: DataFrame, max_level: int = 2) -> DataFrame:
    """Features per arrival day, and how many of them are new that day.

    ``arrivals`` holds ``dataset, graph_id, day`` of every graph.  One row per
    dataset, day with a graph, variant and level up to ``max_level``:
    ``documents`` and distinct ``features`` of the day, ``new_features`` that
    no earlier day has, and the ``vocabulary`` up to and including the day.
    """
    key = ["dataset", "variant", "level"]
    seen = features.join(arrivals, GRAPH).select(*key, "feature", "day").distinct()
    first = F.min("day").over(Window.partitionBy(*key, "feature"))
    daily = seen.withColumn("first", first).groupBy(*key, "day").agg(
        F.count(F.lit(1)).alias("features"), F.count_if(F.col("day") == F.col("first")).alias("new_features")
    )
    days = (
        arrivals.groupBy("dataset", "day").agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("variant", F.explode(F.array(*map(F.lit, ktypes.VARIANTS))))
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max_level))))
    )
    return days.join(daily, [*key, "day"], "left").na.fill(0, ["features", "new_features"]).select(
        *key, "day", "documents", "features", "new_features",
        F.sum("new_features").over(Window.partitionBy(*key).orderBy("day")).alias("vocabulary"),
    )


def approx_vocab_size(features: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct features per (dataset, variant, level) by HyperLogLog++,
    so the vocabulary is never brought together; ``graphs``, the number of graphs
    with a feature at that level, is exact.

    Graphs are counted apart: beside an exact distinct count, Spark would keep and
    move a sketch of several kilobytes for each graph."""
    key = ["dataset", "variant", "level"]
    features = materialise(features.select(*key, "graph_id", "feature"), "features")
    sketches = features.groupBy(*key).agg(F.approx_count_distinct("feature", rsd).alias("approx_features"))
    graphs = features.select(*key, "graph_id").distinct().groupBy(*key).agg(F.count("graph_id").alias("graphs"))
    same = reduce(and_, (F.col(f"s.{c}").eqNullSafe(F.col(f"g.{c}")) for c in key))
    return sketches.alias("s").join(graphs.alias("g"), same).select(*(f"s.{c}" for c in key), "approx_features", "graphs")


def top_features(features: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` features with the largest total count per (dataset, variant).

    Totals are pre-aggregated with map-side combine down to one row per
    vocabulary feature, which is small however many graphs there are; the
    rank then runs over that vocabulary only.  The limit is the report.
    """
    totals = features.groupBy("dataset", "variant", "feature").agg(F.sum("n").alias("est_total"))
    w = Window.partitionBy("dataset", "variant").orderBy(F.desc("est_total"), F.asc("feature"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("dataset", "variant", F.col("rank").cast("int").alias("rank"), "feature", "est_total")
    )
