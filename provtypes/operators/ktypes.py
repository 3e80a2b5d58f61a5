"""Per-vertex structural types (k-types) and their feature keys.

* level 0: the type of every vertex row;
* level 1: the ordered list of ``[relation, target type]`` of all outgoing
  edge rows of a vertex (nothing deduplicated, parallel edges separate);
* level k >= 2: the distinct relation sequences of the sink-terminated walks
  of k edges starting at a vertex, each with the type of its end vertex, in
  the order of their first walk.

Level-k types are computed backwards from the sinks, one hop per step:
``T1(b)`` holds the distinct ``(relation, end type)`` of the sink hops leaving
``b`` with the smallest edge sequence number giving each; ``Tj(a)`` prefixes
the hop ``a -> b`` to every type of ``Tj-1(b)``.  Each step keeps, per vertex
and distinct type, only the lexicographically smallest sequence-number path,
which is exactly the first walk of that type in walk order.  Because the
aggregate runs before the next join, a hub vertex contributes its handful
of distinct types instead of all of its walks, so walk explosion at hubs
never reaches a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provtypes.functions import render
from provtypes.operators import packed
from provtypes.operators.graph import GRAPH, GraphTables
from provtypes.operators.lineage import materialise

VARIANTS = ("NP", "P")
ORDERS = ("seq", "canonical")


def _check_variant(variant: str) -> None:
    if variant not in VARIANTS:
        raise ValueError(f"variant must be one of {VARIANTS}, got {variant!r}")


def _check_order(order: str) -> None:
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}, got {order!r}")


def check(variants: tuple[str, ...], order: str) -> None:
    """An error for unknown variants or orders."""
    _check_order(order)
    for variant in variants:
        _check_variant(variant)


def zero_types(gt: GraphTables, variant: str = "NP") -> DataFrame:
    """Level-0 counts: (dataset, graph_id, feature, n) over distinct vertex rows."""
    _check_variant(variant)
    return (
        gt.vertices()
        .select(*GRAPH, render.zero_key(variant, "type", "primitive_type").alias("feature"))
        .groupBy(*GRAPH, "feature")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _one_types(gt: GraphTables, variants: tuple[str, ...], order: str) -> DataFrame:
    """Level-1 types with their ``variant``: graphs that a task can hold are typed one
    by one, larger ones by joins."""
    check(variants, order)
    rest, large = packed.split(gt, packed.large_graphs(gt))
    found = packed.one_types(rest, variants, order)
    for variant in variants if large is not None else ():
        found = found.unionByName(large_graph_one_types(large, variant, order).withColumn("variant", F.lit(variant)))
    return found


def one_types(gt: GraphTables, variant: str = "NP", order: str = "seq") -> DataFrame:
    """Level-1 type of every vertex with an outgoing clean edge.

    Columns (dataset, graph_id, vertex, feature).  With ``order='seq'`` the
    items follow ``edge_seq``; with ``order='canonical'`` they are sorted by
    their rendered text, so reorderings of the same edges give one key.
    """
    return _one_types(gt, (variant,), order).drop("variant")


def large_graph_one_types(gt: GraphTables, variant: str = "NP", order: str = "seq") -> DataFrame:
    """:func:`one_types` by joins that split a graph over tasks."""
    _check_variant(variant)
    _check_order(order)
    vt = render.end_key(variant, "dst_type", "dst_primitive")
    item = render.one_item("rel", vt)
    e = gt.typed_edges().select(*GRAPH, F.col("src").alias("vertex"), "edge_seq", item.alias("item"))
    if order == "seq":
        items = F.transform(
            F.array_sort(F.collect_list(F.struct("edge_seq", "item"))), lambda x: x["item"]
        )
    else:
        items = F.array_sort(F.collect_list("item"))
    return e.groupBy(*GRAPH, "vertex").agg(render.bracket_join(items).alias("feature"))


def one_types_distinct(gt: GraphTables) -> DataFrame:
    """Distinct level-1 keys per graph and variant: (dataset, graph_id, variant, feature)."""
    return _one_types(gt, VARIANTS, "seq").select(*GRAPH, "variant", "feature").distinct()


def walk_type_steps(gt: GraphTables, max_level: int, materialise_steps: bool = False) -> list[DataFrame]:
    """Distinct sink-walk types per start vertex for walk lengths 1..max_level.

    Element ``j - 1`` of the result has one row per (dataset, graph_id,
    vertex, rels, end_type, end_primitive) for the walks of ``j`` edges, with
    ``ord`` = the smallest edge_seq path (as an array) among its walks.
    With ``materialise_steps`` each step of two or more edges is written
    once and the next step is built from the written table, for callers
    that read every step several times (both variants, several levels).
    """
    if max_level < 1:
        raise ValueError("max_level must be at least 1")
    keys = [*GRAPH, "vertex", "rels", "end_type", "end_primitive"]
    t = (
        gt.sink_hops()
        .select(
            *GRAPH,
            F.col("src").alias("vertex"),
            F.array("hop_rel").alias("rels"),
            F.col("dst_type").alias("end_type"),
            F.col("dst_primitive").alias("end_primitive"),
            "edge_seq",
        )
        .groupBy(*keys)
        .agg(F.array(F.min("edge_seq")).alias("ord"))
    )
    steps = [t]
    hops = gt.hops().select(*GRAPH, F.col("src").alias("vertex"), F.col("dst").alias("next"), "hop_rel", "edge_seq")
    for _ in range(1, max_level):
        prev = steps[-1].withColumnRenamed("vertex", "next")
        t = (
            hops.join(prev, [*GRAPH, "next"], "inner")
            .select(
                *GRAPH,
                "vertex",
                F.concat(F.array("hop_rel"), "rels").alias("rels"),
                "end_type",
                "end_primitive",
                F.concat(F.array("edge_seq"), "ord").alias("ord"),
            )
            .groupBy(*keys)
            .agg(F.min("ord").alias("ord"))
        )
        if materialise_steps:
            t = materialise(t, f"walk_types_{len(steps) + 1}")
        steps.append(t)
    return steps


def render_walk_types(types: DataFrame, variant: str = "NP", order: str = "seq") -> DataFrame:
    """Render per-vertex walk types into level-k keys.

    ``types`` has (dataset, graph_id, vertex, rels, end_type, end_primitive,
    ord) with one row per distinct P-level type.  For NP, types differing
    only in the application type merge first (keeping the smallest ``ord``).
    Output: (dataset, graph_id, vertex, feature).
    """
    _check_variant(variant)
    _check_order(order)
    if variant == "NP":
        types = types.groupBy(*GRAPH, "vertex", "rels", "end_type").agg(F.min("ord").alias("ord"))
        vt = render.vertex_key_np("end_type")
    else:
        vt = render.vertex_key_p("end_type", "end_primitive")
    parts = F.concat(F.transform("rels", lambda r: render.pyrepr(r)), F.array(vt))
    t = types.select(*GRAPH, "vertex", "ord", parts.alias("parts"))
    if order == "seq":
        collected = F.transform(
            F.array_sort(F.collect_list(F.struct("ord", "parts"))), lambda x: x["parts"]
        )
    else:
        collected = F.array_sort(F.collect_list("parts"))
    return t.groupBy(*GRAPH, "vertex").agg(render.walk_key(collected).alias("feature"))


def k_types(gt: GraphTables, k: int, variant: str = "NP", order: str = "seq") -> DataFrame:
    """Level-k type (k >= 2) of every vertex starting a sink walk of k edges."""
    if k < 2:
        raise ValueError("k_types needs k >= 2; use zero_types / one_types below")
    return render_walk_types(walk_type_steps(gt, k)[k - 1], variant, order)


def motifs(gt: GraphTables) -> DataFrame:
    """Motif text per start vertex of the level-2 NP walk types.

    For positions relation 1, relation 2 and end type, the distinct values in
    first-seen order are joined by ``|`` inside brackets; the three parts are
    joined by an arrow: ``[der|gen]→[usd]→[ent]``.  Graphs that a task can hold are
    read one by one, larger ones by joins.
    """
    rest, large = packed.split(gt, packed.large_graphs(gt))
    found = packed.motifs(rest)
    return found if large is None else found.unionByName(large_graph_motifs(large))


def large_graph_motifs(gt: GraphTables) -> DataFrame:
    """:func:`motifs` by joins that split a graph over tasks."""
    types = walk_type_steps(gt, 2)[1]
    types = types.groupBy(*GRAPH, "vertex", "rels", "end_type").agg(F.min("ord").alias("ord"))
    parts = F.concat("rels", F.array(render.plain("end_type")))
    ordered = F.transform(
        F.array_sort(F.collect_list(F.struct("ord", parts.alias("parts")))), lambda x: x["parts"]
    )
    t = types.groupBy(*GRAPH, "vertex").agg(ordered.alias("types"))
    motif = F.array_join(
        F.transform(
            F.sequence(F.lit(0), F.lit(2)),
            lambda i: F.concat(
                F.lit("["),
                F.array_join(F.array_distinct(F.transform("types", lambda p: p[i])), "|"),
                F.lit("]"),
            ),
        ),
        "→",
    )
    return t.select(*GRAPH, "vertex", motif.alias("motif"))
