"""Level-3 and level-4 NP features against a brute-force enumeration of all
sink-terminated walks, with keys rendered by Python's own ``str`` of the
nested lists and tuples the keys are defined by."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from provtypes.operators import features
from provtypes.operators.graph import GraphTables
from tests.conftest import data_dir


def _expected(gt: GraphTables, levels):
    kinds = {}
    for r in gt.vertices().select("dataset", "graph_id", "vertex_id", "v_seq", "vrow_id", "type").collect():
        key = (r["dataset"], r["graph_id"], r["vertex_id"])
        rank = (r["v_seq"], r["vrow_id"])
        if key not in kinds or rank > kinds[key][0]:
            kinds[key] = (rank, r["type"])
    out = defaultdict(list)
    last = {}
    for r in gt.clean_edges().select("dataset", "graph_id", "edge_seq", "src", "dst", "rel").collect():
        g = (r["dataset"], r["graph_id"])
        out[(g, r["src"])].append((r["edge_seq"], r["dst"]))
        pair = (g, r["src"], r["dst"])
        if pair not in last or r["edge_seq"] > last[pair][0]:
            last[pair] = (r["edge_seq"], r["rel"])
    for v in out.values():
        v.sort()
    counts = Counter()
    starts = list(out)
    for k in levels:
        for g, v in starts:
            walks = []

            def extend(u, path, seqs):
                if len(path) == k:
                    if not out.get((g, u)):
                        walks.append((seqs, path, u))
                    return
                for seq, d in out.get((g, u), []):
                    extend(d, path + [last[(g, u, d)][1]], seqs + [seq])

            extend(v, [], [])
            if not walks:
                continue
            types = []
            for _, rels, end in sorted(walks):
                t = [*rels, kinds[(g[0], g[1], end)][1]]
                if t not in types:
                    types.append(t)
            key = str([types[0]]) if len(types) == 1 else str(list(zip(*types)))
            counts[(g[0], g[1], k, key)] += 1
    return counts


@pytest.mark.parametrize("corpus", ["sf0.001", "odd"])
def test_levels_3_and_4_brute_force(spark, corpus):
    gt = GraphTables.from_folder(spark, os.path.join(data_dir(), corpus))
    got = features.graph_features(gt, "NP", 4).where(F.col("level") >= 3).collect()
    want = _expected(gt, (3, 4))
    assert Counter({(r["dataset"], r["graph_id"], r["level"], r["feature"]): r["n"] for r in got}) == want


@pytest.mark.parametrize("corpus", ["sf0.001", "odd"])
def test_greedy_level_3_brute_force(spark, corpus):
    from provtypes.plans import graph_jobs
    from tests.test_walks_brute_force import _greedy

    folder = os.path.join(data_dir(), corpus)
    gt = GraphTables.from_folder(spark, folder)
    kinds, last, rows = {}, {}, defaultdict(list)
    for r in gt.vertices().select("dataset", "graph_id", "vertex_id", "v_seq", "vrow_id", "type").collect():
        key, rank = (r["dataset"], r["graph_id"], r["vertex_id"]), (r["v_seq"], r["vrow_id"])
        if key not in kinds or rank > kinds[key][0]:
            kinds[key] = (rank, r["type"])
    for r in gt.clean_edges().select("dataset", "graph_id", "edge_seq", "src", "dst", "rel").collect():
        g = (r["dataset"], r["graph_id"])
        rows[g].append((r["edge_seq"], r["src"], r["dst"]))
        pair = (g, r["src"], r["dst"])
        if pair not in last or r["edge_seq"] > last[pair][0]:
            last[pair] = (r["edge_seq"], r["rel"])
    want = Counter()
    for g, edges in rows.items():
        per_vertex = defaultdict(list)
        for s1, s2, verts in sorted(_greedy(edges, 3)):
            t = [last[(g, verts[i], verts[i + 1])][1] for i in range(3)] + [kinds[(g[0], g[1], verts[-1])][1]]
            if t not in per_vertex[verts[0]]:
                per_vertex[verts[0]].append(t)
        for types in per_vertex.values():
            key = str([types[0]]) if len(types) == 1 else str(list(zip(*types)))
            want[(g[0], g[1], key)] += 1
    got = Counter({(r["dataset"], r["graph_id"], r["feature"]): r["n"] for r in graph_jobs.graph_features_greedy_k3(spark, folder).collect()})
    assert got == want
