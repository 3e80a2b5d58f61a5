"""Graphs held by one task and graphs split by joins have the same features."""

from __future__ import annotations

import os

import pytest

from provtypes.operators import features, ktypes, packed
from provtypes.operators.graph import GraphTables
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("corpus", ["sf0.001", "odd"])
@pytest.mark.parametrize(("max_level", "order"), [(4, "seq"), (2, "canonical"), (0, "seq")])
def test_both_ways_agree(spark, corpus, max_level, order, monkeypatch):
    folder = os.path.join(data_dir(), corpus)
    whole = spark_rows(features.features_by_variant(GraphTables.from_folder(spark, folder), max_level, order))
    original = packed.large_graphs
    monkeypatch.setattr(packed, "large_graphs", lambda gt: original(gt, 12))
    assert spark_rows(features.features_by_variant(GraphTables.from_folder(spark, folder), max_level, order)) == whole


@pytest.fixture()
def graphs(spark):
    """Two made-up graphs with repeated rows and vertex ids, parallel and dangling
    edges, a loop, and types that are missing or hold quotes."""
    vertices = [(g, i, *v) for g in ("g1", "g2") for i, v in enumerate([
        ("a", "ent", None), ("b", "act", "x:it's"), ("c", None, "x:C"), ("d", "agt", "x:D"), ("a", "ent", "x:last"), ("e", "ent", "x:E"),
    ])]
    edges = [(g, i, *e) for g in ("g1", "g2") for i, e in enumerate([
        ("a", "b", "gen"), ("b", "c", "usd"), ("a", "b", "inf"), ("b", "d", "waw"), ("e", "e", "der"), ("e", "b", "gen"), ("a", "gone", "der"), ("gone", "a", "der"),
    ]) if g == "g1" or i < 4]
    rows = lambda found: [("set", *r, n) for n, r in enumerate(found)] + [("set", *found[0], 0)]
    v = spark.createDataFrame(rows(vertices), "dataset string, graph_id string, v_seq long, vertex_id string, type string, primitive_type string, vrow_id long")
    e = spark.createDataFrame(rows(edges), "dataset string, graph_id string, edge_seq long, src string, dst string, rel string, erow_id long")
    return lambda: GraphTables(v, e)


@pytest.mark.parametrize(("types", "by_joins"), [
    (lambda gt: ktypes.one_types(gt, "P"), lambda gt: ktypes.large_graph_one_types(gt, "P")),
    (lambda gt: ktypes.one_types(gt, "NP", "canonical"), lambda gt: ktypes.large_graph_one_types(gt, "NP", "canonical")),
    (ktypes.motifs, ktypes.large_graph_motifs),
])
def test_types_of_vertices_agree(graphs, types, by_joins, monkeypatch):
    expected, original = spark_rows(by_joins(graphs())), packed.large_graphs
    assert expected and spark_rows(types(graphs())) == expected
    monkeypatch.setattr(packed, "large_graphs", lambda gt: original(gt, 12))
    assert spark_rows(types(graphs())) == expected


@pytest.mark.parametrize("types", [lambda gt: ktypes.one_types(gt, "P"), ktypes.motifs])
def test_small_graphs_are_typed_without_joins(graphs, types):
    plan = types(graphs())._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "Join" not in plan


def test_text_is_quoted_alike(spark):
    from provtypes.functions.render import pyrepr

    # made-up texts with quotes, escapes and letters beyond ASCII
    texts = [None, "", "a", "it's", 'say "x"', "it's \"x\"", "\\", "a\tb\nc\rd", "é  ", "'", '"']
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in table.select(pyrepr("t")).collect()] == [packed.quoted(t) for t in texts]
