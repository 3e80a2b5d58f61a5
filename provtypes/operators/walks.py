"""Walks over the clean edge table: pairs, sink-terminated walks, greedy walks,
walk counts and depth.

A walk of k edges is a sequence of edge rows, each starting at the previous
one's target.  A *sink walk* ends at a vertex without outgoing clean edges.
Relations of walk hops are last-wins per source-target pair (see
:meth:`GraphTables.hops`).  Joins are equi-joins on ``(dataset, graph_id,
vertex)``; counts are computed by dynamic programming over per-vertex
totals so that reports never enumerate the walks they count.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provtypes.operators import packed
from provtypes.operators.graph import GRAPH, GraphTables
from provtypes.operators.lineage import cut_lineage


def _clean(vertices: list[tuple], edges: list[tuple]) -> list[tuple]:
    """The edges of one graph whose two ends are vertices of it."""
    ids = {v[0] for v in vertices} - {None}
    return [e for e in edges if e[1] in ids and e[2] in ids]


def vertex_names(n: int) -> list[str]:
    """Column names of the first ``n`` vertices of a walk: a to z, then v26, ..."""
    return [chr(ord("a") + i) if i < 26 else f"v{i}" for i in range(n)]


def edge_pairs(gt: GraphTables) -> DataFrame:
    """Every ordered pair of clean edge rows (e1, e2) with e1.dst = e2.src."""
    e = gt.clean_edges()
    e1 = e.select(*GRAPH, F.col("edge_seq").alias("seq1"), F.col("src").alias("a"), F.col("dst").alias("b"))
    e2 = e.select(*GRAPH, F.col("edge_seq").alias("seq2"), F.col("src").alias("b"), F.col("dst").alias("c"))
    return e1.join(e2, [*GRAPH, "b"], "inner").select(*GRAPH, "seq1", "seq2", "a", "b", "c")


def sink_walks(gt: GraphTables, k: int) -> DataFrame:
    """All sink-terminated walks of exactly ``k`` edges (complete mode).

    Columns: seq1..seqk, the k+1 vertices a, b, ..., and r1..rk.  Built from
    the last hop backwards so every intermediate row already ends in a sink.
    """
    if k < 1:
        raise ValueError("sink walks need k >= 1")
    names = vertex_names(k + 1)
    w = gt.sink_hops().select(
        *GRAPH,
        F.col("edge_seq").alias(f"seq{k}"),
        F.col("src").alias(names[k - 1]),
        F.col("dst").alias(names[k]),
        F.col("hop_rel").alias(f"r{k}"),
    )
    hops = gt.hops()
    for i in range(k - 1, 0, -1):
        h = hops.select(
            *GRAPH,
            F.col("edge_seq").alias(f"seq{i}"),
            F.col("src").alias(names[i - 1]),
            F.col("dst").alias(names[i]),
            F.col("hop_rel").alias(f"r{i}"),
        )
        w = h.join(w, [*GRAPH, names[i]], "inner")
    cols = [f"seq{i}" for i in range(1, k + 1)] + names + [f"r{i}" for i in range(1, k + 1)]
    return w.select(*GRAPH, *cols)


def sink_walk_counts(gt: GraphTables, max_k: int) -> list[DataFrame]:
    """Number of sink walks of 1..max_k edges per start vertex.

    Element ``j - 1`` has (dataset, graph_id, vertex, walks) for walks of
    ``j`` edges: walks_1(b) counts sink hops leaving b and
    walks_j(a) = sum over edge rows a -> b of walks_{j-1}(b).  Only
    per-vertex totals move through the shuffles.
    """
    c = gt.sink_hops().groupBy(*GRAPH, F.col("src").alias("vertex")).agg(
        F.count(F.lit(1)).alias("walks")
    )
    out = [c]
    hops = gt.hops().select(*GRAPH, F.col("src").alias("vertex"), F.col("dst").alias("next"))
    for _ in range(1, max_k):
        prev = out[-1].withColumnRenamed("vertex", "next")
        c = hops.join(prev, [*GRAPH, "next"], "inner").groupBy(*GRAPH, "vertex").agg(
            F.sum("walks").alias("walks")
        )
        out.append(c)
    return out


def fanout_report(gt: GraphTables, limit: int = 10000) -> DataFrame:
    """Start vertices with more than ``limit`` sink-terminated two-edge walks.

    Columns (dataset, graph_id, vertex, walks, distinct_types); the walk
    count comes from :func:`sink_walk_counts`, so the report itself never
    materialises the walks it warns about.
    """
    from provtypes.operators.ktypes import walk_type_steps

    counts = sink_walk_counts(gt, 2)[1].where(F.col("walks") > limit)
    types = (
        walk_type_steps(gt, 2)[1]
        .select(*GRAPH, "vertex", "rels", "end_type")
        .distinct()
        .groupBy(*GRAPH, "vertex")
        .agg(F.count(F.lit(1)).alias("distinct_types"))
    )
    return counts.join(types, [*GRAPH, "vertex"], "left").select(
        *GRAPH, "vertex", F.col("walks").cast("bigint").alias("walks"),
        F.coalesce("distinct_types", F.lit(0)).cast("bigint").alias("distinct_types"),
    )


def assert_fanout_within(gt: GraphTables, limit: int = 10000) -> None:
    """Fail a guarded feature run when some vertex starts more than ``limit``
    two-edge sink walks; never truncate."""
    over = fanout_report(gt, limit).limit(1).collect()
    if over:
        r = over[0]
        raise ValueError(
            f"vertex {r['vertex']!r} of graph {r['graph_id']!r} starts {r['walks']} "
            f"sink walks, above the limit {limit}"
        )


# ----------------------------------------------------------------- greedy


def greedy_tails(edges: list[tuple], k: int) -> dict[tuple, tuple]:
    """The vertices that the greedy mode adds to a walk whose second edge is the key,
    ``src, dst``, for the walks that are kept; see :func:`greedy_walks_raw`.
    ``edges`` are ``seq, src, dst, ...`` of one graph, in order."""
    copies, outs = defaultdict(list), defaultdict(list)
    for seq, src, dst, *_ in edges:
        copies[src, dst].append(seq)
        outs[src].append((seq, dst))

    def following(last: tuple, cursor: tuple | None) -> tuple | None:
        ahead, own = outs.get(last[1]), copies[last]
        if not ahead:
            return None
        if cursor is None:
            return own[0], *ahead[0]
        at = bisect_left(own, cursor[0])
        if at < len(own) and own[at] == cursor[0]:
            later = bisect_right(ahead, cursor[1], key=lambda e: e[0])
            if later < len(ahead):
                return own[at], *ahead[later]
            at = bisect_right(own, cursor[0])
        return (own[at], *ahead[0]) if at < len(own) else None

    tails = {}
    for start in copies:
        last, added = start, []
        for _ in range(k - 1):
            cursor = None
            while len(added) <= k - 2 and (hit := following(last, cursor)):
                cursor, last = hit[:2], (last[1], hit[2])
                added.append(hit[2])
        if len(added) == k - 2:
            tails[start] = tuple(added)
    return tails


def _greedy_paths(edges: list[tuple], k: int) -> Iterator[tuple[int, int, list[str]]]:
    """``seq1, seq2, verts`` of the greedy walks of one graph."""
    tails, outs = greedy_tails(edges, k), defaultdict(list)
    for seq, src, dst, *_ in edges:
        if (src, dst) in tails:
            outs[src].append((seq, dst))
    for seq, src, dst, *_ in edges:
        for seq2, end in outs.get(dst, ()):
            yield seq, seq2, [src, dst, end, *tails[dst, end]]


def greedy_walks_raw(gt: GraphTables, k: int) -> DataFrame:
    """Walks of the greedy single-continuation mode with ``k - 1`` passes.

    Pairs of a graph are ordered by (seq1, seq2).  Every pair starts one walk
    of two edges with its cursor before the first pair.  A pass scans the
    pairs after the cursor; at a pair whose first edge equals the walk's
    last edge (as a src-dst value) it appends the pair's second edge and
    moves the cursor there.  After ``k - 1`` passes a walk with exactly ``k``
    edges is kept; a walk that ever exceeds ``k`` is discarded.

    How a walk goes on depends on its second edge only, so each distinct edge
    is followed once.  Graphs that a task can hold are walked in memory.
    Output columns: dataset, graph_id, seq1, seq2, verts (the k+1 vertices).
    """
    if k < 2:
        raise ValueError("greedy walks need k >= 2")
    rest, large = packed.split(gt, packed.large_graphs(gt))
    found = packed.each_graph(
        rest, lambda vertices, edges: _greedy_paths(_clean(vertices, edges), k), "seq1 long, seq2 long, verts array<string>"
    ).na.drop(subset=GRAPH)
    return found if large is None else found.unionByName(large_graph_greedy_walks(large, k))


_WALK = [*GRAPH, "b", "c"]
_CARRIED = ["verts", "last_src", "last_dst", "len", "cur1", "cur2", "pass_no"]


def next_matches(state: DataFrame, clean: DataFrame, k: int) -> DataFrame:
    """The pairs that may go on each walk of ``state``: the walk's columns and
    ``hit`` (``s1, s2, to``), null where a copy of its last edge gives none.

    The next match after cursor (c1, c2) for last edge (u, v) is the smallest
    (seq_x, seq_y) over copies x of (u, v) and out-edges y of v with (seq_x, seq_y) >
    (c1, c2): for copies with seq_x > c1 it is v's first out-edge, and only for a copy
    with seq_x = c1 (a walk running round a self loop) is a later out-edge needed.
    These few walks are joined apart, so that the others stay spread over all tasks.
    """
    active = (F.col("pass_no") < k - 1) & (F.col("len") <= k)
    copies = clean.select(*GRAPH, F.col("src").alias("last_src"), F.col("dst").alias("last_dst"), F.col("edge_seq").alias("seq_x"))
    first_out = clean.groupBy(*GRAPH, F.col("src").alias("last_dst")).agg(F.min_by(F.struct("edge_seq", "dst"), "edge_seq").alias("fo"))
    outs = clean.select(*GRAPH, F.col("src").alias("last_dst"), F.col("edge_seq").alias("seq_y"), F.col("dst").alias("dst_y"))
    match = lambda seq, to: F.struct(F.col("seq_x").alias("s1"), F.col(seq).alias("s2"), F.col(to).alias("to")).alias("hit")
    last = [*GRAPH, "last_src", "last_dst"]

    after = active & (F.col("cur1").isNull() | (F.col("seq_x") > F.col("cur1"))) & F.col("fo").isNotNull()
    rows = state.join(copies, last).join(first_out, [*GRAPH, "last_dst"], "left")
    found = rows.select(*_WALK, *_CARRIED, F.when(after, match("fo.edge_seq", "fo.dst")).alias("hit"))
    same = state.where(active).join(copies, last).where(F.col("seq_x") == F.col("cur1"))
    later = same.join(outs, [*GRAPH, "last_dst"]).where(F.col("seq_y") > F.col("cur2"))
    return found.union(later.select(*_WALK, *_CARRIED, match("seq_y", "dst_y")))


def large_graph_greedy_walks(gt: GraphTables, k: int) -> DataFrame:
    """:func:`greedy_walks_raw` by joins that split a graph over tasks.

    One loop step advances every walk by one match or ends its pass, so
    ``2 (k - 1)`` steps are enough; see :func:`next_matches`.
    """
    clean = gt.clean_edges()
    keys = _WALK
    state = clean.select(*GRAPH, F.col("src").alias("b"), F.col("dst").alias("c")).distinct().select(
        *keys,
        F.array("b", "c").alias("verts"),
        F.col("b").alias("last_src"),
        F.col("c").alias("last_dst"),
        F.lit(2).alias("len"),
        F.lit(None).cast("bigint").alias("cur1"),
        F.lit(None).cast("bigint").alias("cur2"),
        F.lit(0).alias("pass_no"),
    )
    for _ in range(2 * (k - 1)):
        best = next_matches(state, clean, k).groupBy(*keys).agg(
            *[F.first(c).alias(c) for c in _CARRIED], F.min("hit").alias("hit")
        )
        act = (F.col("pass_no") < k - 1) & (F.col("len") <= k)
        hit = act & F.col("hit").isNotNull()
        miss = act & F.col("hit").isNull()
        state = best.select(
            *keys,
            F.when(hit, F.concat("verts", F.array("hit.to"))).otherwise(F.col("verts")).alias("verts"),
            F.when(hit, F.col("last_dst")).otherwise(F.col("last_src")).alias("last_src"),
            F.when(hit, F.col("hit.to")).otherwise(F.col("last_dst")).alias("last_dst"),
            F.when(hit, F.col("len") + 1).otherwise(F.col("len")).alias("len"),
            F.when(hit, F.col("hit.s1")).when(miss, F.lit(None)).otherwise(F.col("cur1")).alias("cur1"),
            F.when(hit, F.col("hit.s2")).when(miss, F.lit(None)).otherwise(F.col("cur2")).alias("cur2"),
            F.when(miss, F.col("pass_no") + 1).otherwise(F.col("pass_no")).alias("pass_no"),
        )
        # the next step reads it twice
        state = cut_lineage(state)
    done = (F.col("len") == k) & (F.col("pass_no") == k - 1)
    return edge_pairs(gt).join(state.where(done).select(*keys, "verts"), keys).select(
        *GRAPH, "seq1", "seq2", F.concat(F.array("a"), "verts").alias("verts")
    )


def greedy_walks(gt: GraphTables, k: int = 3) -> DataFrame:
    """Greedy walks with their vertices as columns a, b, c, ...."""
    names = vertex_names(k + 1)
    w = greedy_walks_raw(gt, k)
    return w.select(*GRAPH, "seq1", "seq2", *[F.col("verts")[i].alias(n) for i, n in enumerate(names)])


def greedy_walk_types(gt: GraphTables, k: int = 3) -> DataFrame:
    """Distinct walk types of greedy walks per start vertex, in the shape of
    :func:`provtypes.operators.ktypes.walk_type_steps` (``ord`` = starting pair)."""

    def types(vertices: list[tuple], edges: list[tuple]) -> Iterator[tuple]:
        kinds = {v: (kind, primitive) for v, kind, primitive in vertices}
        edges, first = _clean(vertices, edges), {}
        last = {(src, dst): relation for _, src, dst, relation in edges}
        for seq1, seq2, verts in _greedy_paths(edges, k):
            key = verts[0], tuple(last[hop] for hop in zip(verts, verts[1:])), kinds[verts[-1]]
            first[key] = min(first.get(key, (seq1, seq2)), (seq1, seq2))
        for (vertex, relations, end), order in first.items():
            yield vertex, relations, *end, order

    rest, large = packed.split(gt, packed.large_graphs(gt))
    columns = "vertex string, rels array<string>, end_type string, end_primitive string, ord array<long>"
    found = packed.each_graph(rest, types, columns).na.drop(subset=GRAPH)
    return found if large is None else found.unionByName(_large_graph_greedy_types(large, k))


def _large_graph_greedy_types(gt: GraphTables, k: int) -> DataFrame:
    """:func:`greedy_walk_types` by joins."""
    w = large_graph_greedy_walks(gt, k).select(
        *GRAPH, "seq1", "seq2", F.posexplode(F.slice("verts", 1, k)).alias("pos", "src"),
        F.col("verts"),
    ).withColumn("dst", F.col("verts")[F.col("pos") + 1])
    last = gt.last_relation().select(*GRAPH, "src", "dst", "rel")
    hops = w.join(last, [*GRAPH, "src", "dst"], "inner").groupBy(*GRAPH, "seq1", "seq2").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "rel"))), lambda x: x["rel"]).alias("rels"),
        F.first(F.element_at("verts", -1)).alias("end"),
        F.first(F.col("verts")[0]).alias("vertex"),
    )
    lk = gt.vertex_lookup().select(
        *GRAPH, F.col("vertex_id").alias("end"), F.col("type").alias("end_type"),
        F.col("primitive_type").alias("end_primitive"),
    )
    return (
        hops.join(lk, [*GRAPH, "end"], "inner")
        .groupBy(*GRAPH, "vertex", "rels", "end_type", "end_primitive")
        .agg(F.min(F.array("seq1", "seq2")).alias("ord"))
    )


def mode_comparison(gt: GraphTables, ks=(2, 3, 4)) -> DataFrame:
    """Per dataset and k: complete and greedy sink-walk counts and the number
    of graphs where they differ."""

    def counts(vertices: list[tuple], edges: list[tuple]) -> Iterator[tuple]:
        edges = _clean(vertices, edges)
        into, sources = Counter(e[2] for e in edges), {e[1] for e in edges}
        ahead = {v: 1 for v in into if v not in sources}
        for level in range(1, max(ks) + 1 if edges else 1):
            longer: Counter = Counter()
            for _, src, dst, _ in edges:
                longer[src] += ahead.get(dst, 0)
            ahead = longer
            if level in ks:
                tails = greedy_tails(edges, level)
                yield level, ahead.total(), sum(into[src] for _, src, dst, _ in edges if (src, dst) in tails)

    rest, large = packed.split(gt, packed.large_graphs(gt))
    found = packed.each_graph(rest, counts, "k int, complete long, greedy long").na.drop(subset=GRAPH)
    if large is not None:
        found = found.unionByName(_large_graph_walk_counts(large, ks))
    return found.groupBy("dataset", "k").agg(
        F.sum("complete").alias("complete"), F.sum("greedy").alias("greedy"), F.count_if(F.col("complete") != F.col("greedy")).alias("graphs_differ")
    ).select("dataset", "k", "complete", "greedy", "graphs_differ")


def _large_graph_walk_counts(gt: GraphTables, ks: tuple[int, ...]) -> DataFrame:
    """``dataset, graph_id, k, complete, greedy`` by joins, for every graph with an edge."""
    steps, parts = sink_walk_counts(gt, max(ks)), []
    for k in ks:
        parts.append(steps[k - 1].select(*GRAPH, F.lit(k).alias("k"), F.col("walks").alias("complete"), F.lit(0).alias("greedy")))
        parts.append(large_graph_greedy_walks(gt, k).select(*GRAPH, F.lit(k).alias("k"), F.lit(0).alias("complete"), F.lit(1).alias("greedy")))
    # a graph without walks of some length counts zero
    every = gt.clean_edges().select(*GRAPH).distinct().withColumn("k", F.explode(F.array(*map(F.lit, ks))))
    parts.append(every.withColumn("complete", F.lit(0)).withColumn("greedy", F.lit(0)))
    return reduce(DataFrame.unionByName, parts).groupBy(*GRAPH, "k").agg(F.sum("complete").alias("complete"), F.sum("greedy").alias("greedy"))


# ------------------------------------------------------------------ depth


def _grow(frontier_seed: DataFrame, step) -> DataFrame:
    """Fixed-point loop helper: ``step(known, frontier) -> new rows``; stops when
    no new rows appear.  Each round's new rows are materialised once; the
    known set is the union of those materialised pieces, so its plan is a
    list of scans and nothing is recomputed or rewritten."""
    known = cut_lineage(frontier_seed)
    frontier = known
    while True:
        new = cut_lineage(step(known, frontier))
        if new.isEmpty():
            return known
        known = known.unionByName(new)
        frontier = new


def walk_depth(src: list[str], dst: list[str]) -> tuple[int | None, bool]:
    """Depth and cyclic flag of one graph, in time proportional to its edges.

    Vertices are peeled from the sinks upwards, each after the last of its
    successors that reach a sink, one edge further from the sinks than that one.
    """
    before: dict[str, list[str]] = {}
    for a, b in set(zip(src, dst)):
        before.setdefault(b, []).append(a)
    vertices = {*src, *dst}
    reach = vertices - set(src)
    front = list(reach)
    while front:
        front = list({a for b in front for a in before.get(b, ())} - reach)
        reach.update(front)
    waits: dict[str, int] = {}
    for b in reach:
        for a in before.get(b, ()):
            waits[a] = waits.get(a, 0) + 1
    front, depth, peeled = list(vertices - set(src)), -1, 0
    while front:
        depth, peeled, above = depth + 1, peeled + len(front), []
        for b in front:
            for a in before.get(b, ()):
                waits[a] -= 1
                if not waits[a]:
                    above.append(a)
        front = above
    stuck = peeled < len(reach)
    return (None if stuck or depth < 0 else depth), stuck or len(reach) < len(vertices)


def max_walk_depth(gt: GraphTables, small: int = packed.MOST_ROWS) -> DataFrame:
    """Longest sink-terminated walk per graph with at least one clean edge:
    ``dataset, graph_id, depth, cyclic``.

    Graphs of at most ``small`` rows, which is nearly all of them, are measured one
    after another by :func:`walk_depth`; larger ones are peeled on the cluster."""

    def measure(vertices: list[tuple], edges: list[tuple]) -> Iterator[tuple]:
        edges = _clean(vertices, edges)
        if edges:
            yield walk_depth([e[1] for e in edges], [e[2] for e in edges])

    rest, large = packed.split(gt, packed.large_graphs(gt, small))
    depths = packed.each_graph(rest, measure, "depth int, cyclic boolean").na.drop(subset=GRAPH)
    if large is None:
        return depths
    edges = large.clean_edges().select(*GRAPH, "src", "dst").distinct()
    return depths.unionByName(large_graph_depths(cut_lineage(edges)))


def large_graph_depths(e: DataFrame) -> DataFrame:
    """Depths of graphs given by distinct edges, peeled in rounds over all of
    them; the number of rounds is the length of the longest walk.

    1. ``R``: vertices that reach a sink, by backward breadth-first rounds
       from the sinks.
    2. On edges into ``R``, sinks are peeled in rounds; a vertex leaves in
       the round after all its successors left, so its round number is the
       length of its longest walk to a sink.  If some vertex of ``R`` never
       leaves, a cycle reaches a sink and the depth is unbounded (null).
    3. ``cyclic`` is true when a vertex cannot reach a sink (then it lies on
       or leads into a cycle) or when peeling leaves a remainder.

    Each round moves only the current frontier; work per round shrinks as
    vertices are settled.
    """
    verts = e.select(*GRAPH, F.col("src").alias("v")).unionByName(
        e.select(*GRAPH, F.col("dst").alias("v"))
    ).distinct()
    srcs = e.select(*GRAPH, F.col("src").alias("v")).distinct()
    sinks = verts.join(srcs, [*GRAPH, "v"], "left_anti")

    def reach_step(known, frontier):
        cand = e.join(frontier.withColumnRenamed("v", "dst"), [*GRAPH, "dst"], "inner").select(
            *GRAPH, F.col("src").alias("v")
        ).distinct()
        return cand.join(known, [*GRAPH, "v"], "left_anti")

    reach = _grow(sinks, reach_step)
    er = cut_lineage(e.join(reach.withColumnRenamed("v", "dst"), [*GRAPH, "dst"], "left_semi"))
    out_deg = er.groupBy(*GRAPH, F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("deg"))

    # peel: a vertex is settled at round r when all its successors in R are settled
    settled = cut_lineage(sinks.withColumn("r", F.lit(0)))
    frontier = settled
    rnd = 0
    remaining_deg = cut_lineage(out_deg)
    while True:
        rnd += 1
        done_edges = er.join(frontier.select(*GRAPH, F.col("v").alias("dst")), [*GRAPH, "dst"], "left_semi")
        dec = done_edges.groupBy(*GRAPH, F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("d"))
        remaining_deg = cut_lineage(
            remaining_deg.join(dec, [*GRAPH, "v"], "left").select(
                *GRAPH, "v", (F.col("deg") - F.coalesce("d", F.lit(0))).alias("deg")
            )
        )
        new = cut_lineage(
            remaining_deg.where(F.col("deg") == 0).join(dec, [*GRAPH, "v"], "left_semi")
            .select(*GRAPH, "v", F.lit(rnd).alias("r"))
        )
        if new.isEmpty():
            break
        settled = settled.unionByName(new)
        frontier = new
    unsettled = remaining_deg.where(F.col("deg") > 0).select(*GRAPH).distinct().withColumn("stuck", F.lit(True))
    unreach = verts.join(reach, [*GRAPH, "v"], "left_anti").select(*GRAPH).distinct().withColumn(
        "no_sink", F.lit(True)
    )
    graphs = e.select(*GRAPH).distinct()
    depth = settled.groupBy(*GRAPH).agg(F.max("r").alias("depth"))
    return (
        graphs.join(depth, GRAPH, "left")
        .join(unsettled, GRAPH, "left")
        .join(unreach, GRAPH, "left")
        .select(
            *GRAPH,
            F.when(F.col("stuck").isNull() & F.col("depth").isNotNull(), F.col("depth").cast("int")).alias("depth"),
            (F.col("stuck").isNotNull() | F.col("no_sink").isNotNull()).alias("cyclic"),
        )
    )
