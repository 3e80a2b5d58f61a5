"""Validation reports over the graph tables and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provtypes.operators.graph import GRAPH, GraphTables


def _graph_ids(gt: GraphTables) -> DataFrame:
    return (
        gt.vertices().select(*GRAPH).unionByName(gt.edges().select(*GRAPH)).distinct()
    )


def root_sink_check(gt: GraphTables) -> DataFrame:
    """Graphs whose root (the vertex named like the graph) is missing or not a sink.

    Columns (dataset, graph_id, problem, out_edges); ``out_edges`` counts
    distinct edge rows leaving the root, dangling ones included.
    """
    present = (
        gt.vertices().where(F.col("vertex_id") == F.col("graph_id")).select(*GRAPH).distinct()
        .withColumn("present", F.lit(True))
    )
    out = (
        gt.edges().where(F.col("src") == F.col("graph_id")).groupBy(*GRAPH)
        .agg(F.count(F.lit(1)).alias("out_edges"))
    )
    g = _graph_ids(gt).join(present, GRAPH, "left").join(out, GRAPH, "left")
    problem = (
        F.when(F.col("present").isNull(), "missing").when(F.col("out_edges") > 0, "not_sink")
    )
    return g.select(
        *GRAPH, problem.alias("problem"), F.coalesce("out_edges", F.lit(0)).cast("bigint").alias("out_edges")
    ).where(F.col("problem").isNotNull())


def duplicate_vertices(gt: GraphTables) -> DataFrame:
    """Vertex ids with at least two distinct rows in a graph.

    ``types`` lists their distinct non-null types in byte order and
    ``kept_type`` is the type every look-up sees (row with the largest v_seq).
    """
    order = F.struct("v_seq", *([gt.vertex_row_id] if gt.vertex_row_id else []))
    return (
        gt.vertices()
        .groupBy(*GRAPH, "vertex_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("type")).alias("types"),
            F.max_by("type", order).alias("kept_type"),
        )
        .where(F.col("n_rows") >= 2)
    )


def _count_map(df: DataFrame, key: str, value_name: str) -> DataFrame:
    return (
        df.groupBy("dataset", key).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("dataset")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(key, "n")))).alias(value_name))
    )


def corpus_summary(gt: GraphTables) -> DataFrame:
    """Per dataset: graphs, vertex and edge rows, rows per kind and relation,
    and the largest edge and vertex counts of one graph."""
    v = gt.vertices().withColumn("kind", F.coalesce("type", F.lit("None")))
    e = gt.edges()
    graphs = _graph_ids(gt).groupBy("dataset").agg(F.count(F.lit(1)).alias("graphs"))
    per_v = v.groupBy(*GRAPH).agg(F.count(F.lit(1)).alias("nv"))
    per_e = e.groupBy(*GRAPH).agg(F.count(F.lit(1)).alias("ne"))
    vs = per_v.groupBy("dataset").agg(F.sum("nv").alias("vertices"), F.max("nv").alias("max_vertices"))
    es = per_e.groupBy("dataset").agg(F.sum("ne").alias("edges"), F.max("ne").alias("max_edges"))
    by_type = _count_map(v, "kind", "by_type")
    by_rel = _count_map(e, "rel", "by_rel")
    out = (
        graphs.join(vs, "dataset", "left").join(es, "dataset", "left")
        .join(by_type, "dataset", "left").join(by_rel, "dataset", "left")
    )
    empty = F.create_map().cast("map<string,bigint>")
    return out.select(
        "dataset",
        "graphs",
        F.coalesce("vertices", F.lit(0)).cast("bigint").alias("vertices"),
        F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce("by_type", empty).alias("by_type"),
        F.coalesce("by_rel", empty).alias("by_rel"),
        F.coalesce("max_edges", F.lit(0)).cast("bigint").alias("max_edges"),
        F.coalesce("max_vertices", F.lit(0)).cast("bigint").alias("max_vertices"),
    )


def label_coverage(gt: GraphTables, labels: DataFrame) -> DataFrame:
    """Graphs without a current label (``unlabelled``) and labels naming no
    graph (``orphan_label``); graphs are those with a vertex row."""
    graphs = gt.vertices().select(*GRAPH).distinct()
    lab = labels.select(*GRAPH).distinct()
    unlabelled = graphs.join(lab, GRAPH, "left_anti").withColumn("problem", F.lit("unlabelled"))
    orphan = lab.join(graphs, GRAPH, "left_anti").withColumn("problem", F.lit("orphan_label"))
    return unlabelled.unionByName(orphan)


def assert_no_dangling(gt: GraphTables) -> None:
    """Strict mode: fail when any edge names a vertex id missing from its graph."""
    bad = gt.dangling_edges().limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(
            f"edge {r['src']!r} -> {r['dst']!r} of graph {r['graph_id']!r} has a missing {r['missing']}"
        )
