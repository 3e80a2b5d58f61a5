"""Walk jobs against a brute-force depth-first restatement over the small
corpus and over the corpus with dirt, and the greedy walks against the
complete ones."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from provtypes.operators import packed, walks
from provtypes.operators.graph import GraphTables
from tests.conftest import data_dir

CORPORA = ["sf0.001", "odd"]


def _graphs(spark, corpus):
    gt = GraphTables.from_folder(spark, os.path.join(data_dir(), corpus))
    adj = defaultdict(list)
    for r in gt.clean_edges().select("dataset", "graph_id", "src", "dst").distinct().collect():
        adj[(r["dataset"], r["graph_id"])].append((r["src"], r["dst"]))
    return gt, adj


def _depth(edges):
    succ = defaultdict(set)
    verts = set()
    for s, d in edges:
        succ[s].add(d)
        verts |= {s, d}
    memo, state = {}, {}

    def longest(v):
        # None: an infinite walk to a sink exists or v reaches no sink
        if v in memo:
            return memo[v]
        if state.get(v) == "open":
            return "cycle"
        state[v] = "open"
        if not succ[v]:
            best = 0
        else:
            best = None
            for w in succ[v]:
                x = longest(w)
                if x == "cycle":
                    best = "cycle"
                    break
                if x is not None and (best is None or x + 1 > best):
                    best = x + 1
        state[v] = "done"
        memo[v] = best
        return best

    results = [longest(v) for v in verts]
    if "cycle" in results or any(r is None for r in results):
        return None
    return max(results)


@pytest.mark.parametrize("corpus", CORPORA)
def test_max_walk_depth_brute_force(spark, corpus):
    gt, adj = _graphs(spark, corpus)
    got = {(r["dataset"], r["graph_id"]): r["depth"] for r in walks.max_walk_depth(gt).collect()}
    assert set(got) == set(adj)
    for g, edges in adj.items():
        want = _depth(edges)
        if want is not None:
            assert got[g] == want, g


def _sink_walk_count(edges_with_seq, k):
    out = defaultdict(list)
    for seq, s, d in edges_with_seq:
        out[s].append((seq, d))
    count = Counter()

    def extend(v, n):
        if n == k:
            return 1 if not out[v] else 0
        return sum(extend(d, n + 1) for _, d in out[v])

    starts = {s for _, s, _ in edges_with_seq}
    return sum(extend(v, 0) for v in starts)


@pytest.mark.parametrize("corpus", CORPORA)
@pytest.mark.parametrize("k", [2, 3, 4])
def test_sink_walk_counts_brute_force(spark, corpus, k):
    gt = GraphTables.from_folder(spark, os.path.join(data_dir(), corpus))
    rows = defaultdict(list)
    for r in gt.clean_edges().select("dataset", "graph_id", "edge_seq", "src", "dst").collect():
        rows[(r["dataset"], r["graph_id"])].append((r["edge_seq"], r["src"], r["dst"]))
    want = sum(_sink_walk_count(e, k) for e in rows.values())
    assert walks.sink_walks(gt, k).count() == want


@pytest.mark.parametrize("corpus", CORPORA)
def test_greedy_walks_are_complete_walks(spark, corpus):
    gt = GraphTables.from_folder(spark, os.path.join(data_dir(), corpus))
    greedy = walks.greedy_walks(gt, 3)
    complete = walks.sink_walks(gt, 3)
    cols = ["dataset", "graph_id", "seq1", "seq2", "a", "b", "c", "d"]
    missing = greedy.select(*cols).subtract(complete.select(*cols))
    assert missing.count() == 0


def _greedy(edges, k):
    """Greedy walks of one graph: every pair (e, f) starts a walk; each of the
    k - 1 passes scans the pair list from the front, appending the second
    edge of every pair whose first edge equals the walk's last edge (as a
    src-dst value) and scanning on after it; walks of exactly k edges stay."""
    import bisect

    edges = sorted(edges)
    pairs = [(e, f) for e in edges for f in edges if e[2] == f[1]]
    pairs.sort(key=lambda p: (p[0][0], p[1][0]))
    where = defaultdict(list)
    for i, (e, _) in enumerate(pairs):
        where[(e[1], e[2])].append(i)
    found = []
    for e, f in pairs:
        verts, last = [e[1], e[2], f[2]], (f[1], f[2])
        for _ in range(k - 1):
            cursor = -1
            while len(verts) - 1 <= k:
                positions = where.get(last, [])
                j = bisect.bisect_right(positions, cursor)
                if j == len(positions):
                    break
                cursor = positions[j]
                nxt = pairs[cursor][1]
                verts.append(nxt[2])
                last = (nxt[1], nxt[2])
        if len(verts) - 1 == k:
            found.append((e[0], f[0], tuple(verts)))
    return found


@pytest.mark.parametrize("corpus", CORPORA)
def test_greedy_walks_brute_force(spark, corpus):
    gt = GraphTables.from_folder(spark, os.path.join(data_dir(), corpus))
    rows = defaultdict(list)
    for r in gt.clean_edges().select("dataset", "graph_id", "edge_seq", "src", "dst").collect():
        rows[(r["dataset"], r["graph_id"])].append((r["edge_seq"], r["src"], r["dst"]))
    want = Counter(
        (g[0], g[1], s1, s2, *verts) for g, e in rows.items() for s1, s2, verts in _greedy(e, 3)
    )
    got = Counter(tuple(r) for r in walks.greedy_walks(gt, 3).select(
        "dataset", "graph_id", "seq1", "seq2", "a", "b", "c", "d").collect())
    assert got == want


def made_up_graphs(spark, edges):
    """Graph tables of ``(graph_id, src, dst)`` edges between entities."""
    from provtypes.operators.graph import GraphTables

    ids = sorted({(g, v) for g, a, b in edges for v in (a, b)})
    vertices = spark.createDataFrame([("d", g, i, v, "ent", None) for i, (g, v) in enumerate(ids)], "dataset string, graph_id string, v_seq long, vertex_id string, type string, primitive_type string")
    rows = spark.createDataFrame([("d", g, i, a, b, "der") for i, (g, a, b) in enumerate(edges)], "dataset string, graph_id string, edge_seq long, src string, dst string, rel string")
    return GraphTables(vertices, rows, vertex_row_id=None, edge_row_id=None)


@pytest.mark.parametrize("small", [0, 10_000])
def test_depth_of_made_up_graphs(spark, small):
    edges = [("line", "a", "b"), ("line", "b", "c"), ("line", "a", "c")]
    edges += [("loop", "a", "a")] + [("apart", "a", "b"), ("apart", "x", "y"), ("apart", "y", "x")]
    edges += [("open", "a", "b"), ("open", "b", "a"), ("open", "b", "c")]
    got = {r["graph_id"]: (r["depth"], r["cyclic"]) for r in walks.max_walk_depth(made_up_graphs(spark, edges), small).collect()}
    assert got == {"line": (2, False), "loop": (None, True), "apart": (1, True), "open": (None, True)}


def test_depth_of_a_long_chain_and_rows_of_zeros(spark):
    gt = made_up_graphs(spark, [("chain", f"v{i:05}", f"v{i + 1:05}") for i in range(5000)])
    assert [r["depth"] for r in walks.max_walk_depth(gt).collect()] == [5000]
    short = made_up_graphs(spark, [("one", "a", "b")])
    assert sorted(tuple(r) for r in walks.mode_comparison(short, (2, 3)).collect()) == [("d", 2, 0, 0, 0), ("d", 3, 0, 0, 0)]


def test_small_graphs_are_measured_in_shared_batches(spark):
    gt = made_up_graphs(spark, [(f"g{i}", "a", "b") for i in range(50)])
    depths = walks.max_walk_depth(gt)
    assert "FlatMapGroupsInPandas" not in depths._jdf.queryExecution().toString()
    assert {r["depth"] for r in depths.collect()} == {1} and depths.count() == 50


@pytest.mark.parametrize("corpus", CORPORA)
def test_greedy_walks_agree_in_memory_and_by_joins(spark, corpus, monkeypatch):
    """Graphs of over 12 rows go through joins the second time."""
    folder, original = os.path.join(data_dir(), corpus), packed.large_graphs
    jobs = [lambda gt: walks.greedy_walks(gt, 3), lambda gt: walks.greedy_walk_types(gt, 3), walks.mode_comparison]
    read = lambda: [Counter(map(str, job(GraphTables.from_folder(spark, folder)).collect())) for job in jobs]
    whole = read()
    monkeypatch.setattr(packed, "large_graphs", lambda gt: original(gt, 12))
    assert read() == whole


def test_matches_are_spread_over_tasks(spark):
    """Made-up walks of which none runs round a self loop."""
    edges = spark.range(4000).selectExpr("'d' dataset", "'g' graph_id", "id edge_seq", "concat('v', id) src", "concat('w', id) dst")
    edges = edges.union(edges.selectExpr("dataset", "graph_id", "edge_seq + 4000", "dst", "'end'"))
    state = edges.where("dst != 'end'").selectExpr(
        "dataset", "graph_id", "src b", "dst c", "array(src, dst) verts", "src last_src", "dst last_dst", "2 len", "-1L cur1", "-1L cur2", "0 pass_no"
    )
    original = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    try:
        for key, value in zip(original, ("false", "-1", "8")):
            spark.conf.set(key, value)
        found = walks.next_matches(state, edges, 3).where("hit.to = 'end'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in original.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in found) == 4000 and max(r["count"] for r in found) < 2000
