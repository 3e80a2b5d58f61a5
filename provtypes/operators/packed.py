"""Features of whole graphs, one graph at a time.

Most corpora consist of very many small graphs.  Their rows are brought together
once, by graph, and each task works through its graphs in order; nothing is joined
and no intermediate table is written.  A graph of up to :data:`MOST_ROWS` vertex and
edge rows is held in memory; larger ones take the joins of
:mod:`provtypes.operators.ktypes`, which split a graph over tasks.  Both give the same
feature keys.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provtypes.operators.graph import GRAPH, GraphTables
from provtypes.operators.lineage import materialise

#: Vertex and edge rows of a graph that one task holds at most.
MOST_ROWS = 200_000

FEATURES = "variant string, level int, feature string, n long"

_ARROW = {
    "string": pa.string(), "int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()), "array<long>": pa.list_(pa.int64()),
}
_ESCAPES = str.maketrans({"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"})


def quoted(text: str | None) -> str:
    """The same literal as :func:`provtypes.functions.render.pyrepr`."""
    if text is None:
        return "None"
    escaped = text.translate(_ESCAPES)
    if "'" not in text:
        return f"'{escaped}'"
    return f'"{escaped}"' if '"' not in text else "'" + escaped.replace("'", "\\'") + "'"


def _listed(items: list[str]) -> str:
    return f"[{', '.join(items)}]"


def _walk_key(walks: list[tuple[str, ...]]) -> str:
    """The key of a vertex's distinct walk types, see :func:`render.walk_key`."""
    if len(walks) == 1:
        return f"[{_listed(walks[0])}]"
    return _listed([f"({', '.join(column)})" for column in zip(*walks)])


def _end_keys(types: dict, variant: str) -> dict[tuple, str]:
    """How each vertex type reads inside keys."""
    return {t: f"({quoted(t[0])}, {quoted(t[1])})" if variant == "P" else quoted(t[0]) for t in set(types.values())}


def _one_keys(types: dict, edges: list[tuple], pair: dict[tuple, str], canonical: bool) -> dict[str, str]:
    """The level-1 key of every vertex with outgoing edges."""
    items = defaultdict(list)
    for seq, src, dst, relation in edges:
        items[src].append((seq, f"[{quoted(relation)}, {pair[types[dst]]}]"))
    order = (lambda own: sorted(i for _, i in own)) if canonical else (lambda own: [i for _, i in sorted(own)])
    return {vertex: _listed(order(own)) for vertex, own in items.items()}


def _walks(types: dict, edges: list[tuple], max_level: int) -> list[dict]:
    """Per level from 1: start vertex -> (relations, end type) -> the edge numbers of
    the first such walk that ends in a sink."""
    last = {(src, dst): relation for _, src, dst, relation in edges}
    sources = {src for _, src, _, _ in edges}
    walks: list[dict] = []
    for level in range(1, max_level + 1):
        found: dict = defaultdict(dict)
        for seq, src, dst, _ in edges:
            relation = last[src, dst]
            if level == 1:
                ahead = {((), types[dst]): ()} if dst not in sources else {}
            else:
                ahead = walks[-1].get(dst, {})
            own = found[src] if ahead else None
            for (relations, end), path in ahead.items():
                key, path = ((relation, *relations), end), (seq, *path)
                if key not in own or path < own[key]:
                    own[key] = path
        walks.append(found)
    return walks


def graph_features(vertices: list[tuple], edges: list[tuple], variants: tuple[str, ...], max_level: int, canonical: bool) -> Iterator[tuple[str, int, str, int]]:
    """``variant, level, feature, n`` of one graph.

    ``vertices`` are ``id, type, primitive type`` and ``edges`` ``seq, src, dst,
    relation``, both in order.  Edges with an end that is no vertex are left out."""
    types = {v: (kind, primitive) for v, kind, primitive in vertices}
    edges = [e for e in edges if e[1] in types and e[2] in types]
    walks = _walks(types, edges, max_level) if max_level > 1 else []

    for variant in variants:
        pair = _end_keys(types, variant)
        rows = Counter((kind, primitive) for _, kind, primitive in vertices)
        zero: Counter[str] = Counter()
        for (kind, primitive), n in rows.items():
            zero[f"({quoted(kind)}, {quoted(primitive)})" if variant == "P" else "None" if kind is None else kind] += n
        levels = [zero]
        if max_level:
            levels.append(Counter(_one_keys(types, edges, pair, canonical).values()))
        for found in walks[1:]:
            keys: Counter[str] = Counter()
            for own in found.values():
                first: dict = {}
                for (relations, end), path in own.items():
                    walk = (*map(quoted, relations), pair[end])
                    if walk not in first or path < first[walk]:
                        first[walk] = path
                keys[_walk_key(sorted(first) if canonical else sorted(first, key=lambda w: (first[w], w)))] += 1
            levels.append(keys)
        for level, counts in enumerate(levels):
            for feature, n in counts.items():
                yield variant, level, feature, n


def _rows(gt: GraphTables) -> DataFrame:
    """Vertex and edge rows in one table: vertices first, then in order."""
    row_id = lambda name: (F.col(name) if name else F.monotonically_increasing_id()).cast("long").alias("row_id")
    v = gt.raw_vertices.select(*GRAPH, F.lit(0).alias("part"), F.col("v_seq").alias("seq"), row_id(gt.vertex_row_id), F.col("vertex_id").alias("a"), F.col("type").alias("b"), F.col("primitive_type").alias("c"))
    e = gt.raw_edges.select(*GRAPH, F.lit(1).alias("part"), F.col("edge_seq").alias("seq"), row_id(gt.edge_row_id), F.col("src").alias("a"), F.col("dst").alias("b"), F.col("rel").alias("c"))
    return v.union(e)


def large_graphs(gt: GraphTables, most_rows: int = MOST_ROWS) -> DataFrame:
    """``dataset, graph_id`` of the graphs with more rows than one task may hold."""
    rows = gt.raw_vertices.select(*GRAPH).union(gt.raw_edges.select(*GRAPH))
    return rows.groupBy(*GRAPH).count().where(F.col("count") > most_rows).select(*GRAPH)


def split(gt: GraphTables, large: DataFrame) -> tuple[GraphTables, GraphTables | None]:
    """The graphs that one task can hold, and the ``large`` ones, if there are any."""
    large = materialise(large, "large-graphs")
    return (gt, None) if large.isEmpty() else (gt.without(large), gt.only(large))


def each_graph(gt: GraphTables, find: Callable[[list[tuple], list[tuple]], Iterable[tuple]], columns: str) -> DataFrame:
    """The rows that ``find(vertices, edges)`` gives for each graph of ``gt``, each of
    which must fit into memory: dataset, graph_id and ``columns``.

    ``vertices`` are ``id, type, primitive type`` and ``edges`` ``seq, src, dst,
    relation``, both in order.  Rows that share a row id are copies and count once."""
    schema = f"dataset string, graph_id string, {columns}"
    names, kinds = zip(*(c.split(" ") for c in schema.split(", ")))
    stream = _rows(gt).repartition(*GRAPH).sortWithinPartitions(*GRAPH, "part", "seq", "row_id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def table(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[k]) for c, k in zip(zip(*found), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for graph, own in groupby(rows(batches), key=lambda r: r[:2]):
            vertices, edges, before = [], [], None
            for _, _, part, seq, row_id, a, b, c in own:
                if (part, row_id) != before:
                    (edges if part else vertices).append((seq, a, b, c) if part else (a, b, c))
                before = part, row_id
            for row in find(vertices, edges):
                found.append((*graph, *row))
                if len(found) > 20_000:
                    yield table(found)
                    found = []
        if found:
            yield table(found)

    return stream.mapInArrow(run, schema)


def features(gt: GraphTables, variants: tuple[str, ...], max_level: int, order: str) -> DataFrame:
    """Features of all graphs of ``gt``, each of which must fit into memory:
    dataset, graph_id, variant, level, feature, n."""
    canonical = order == "canonical"
    return each_graph(gt, lambda vertices, edges: graph_features(vertices, edges, variants, max_level, canonical), FEATURES)


def _typed(vertices: list[tuple], edges: list[tuple]) -> tuple[dict, list[tuple]]:
    """The type of every vertex, and the edges whose two ends are vertices."""
    types = {v: (kind, primitive) for v, kind, primitive in vertices if v is not None}
    return types, [e for e in edges if e[1] in types and e[2] in types]


def one_types(gt: GraphTables, variants: tuple[str, ...], order: str) -> DataFrame:
    """Level-1 types of the vertices of all graphs of ``gt``, each of which must fit
    into memory: dataset, graph_id, variant, vertex, feature."""

    def find(vertices: list[tuple], edges: list[tuple]) -> Iterator[tuple]:
        types, edges = _typed(vertices, edges)
        for variant in variants:
            keys = _one_keys(types, edges, _end_keys(types, variant), order == "canonical")
            yield from ((variant, vertex, key) for vertex, key in keys.items())

    return each_graph(gt, find, "variant string, vertex string, feature string").na.drop(subset=GRAPH)


def motifs(gt: GraphTables) -> DataFrame:
    """Motif texts of the start vertices of all graphs of ``gt``, each of which must
    fit into memory: dataset, graph_id, vertex, motif."""

    def find(vertices: list[tuple], edges: list[tuple]) -> Iterator[tuple]:
        types, edges = _typed(vertices, edges)
        for vertex, own in _walks(types, edges, 2)[1].items():
            ordered = sorted((path, (*relations, "None" if end[0] is None else end[0])) for (relations, end), path in own.items())
            yield vertex, "→".join(f"[{'|'.join(v for v in dict.fromkeys(values) if v is not None)}]" for values in zip(*(walk for _, walk in ordered)))

    return each_graph(gt, find, "vertex string, motif string").na.drop(subset=GRAPH)
