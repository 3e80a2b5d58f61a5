"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors are dealt to shards by a hash of their id.  The task of a shard reads
its vectors, builds a tree and then answers the queries as they stream past;
the best hits of all shards are merged by a ranked window.

A vantage-point tree needs a metric.  With ``M`` the largest norm of a shard,
every vector gets one more component, ``sqrt(M^2 - |x|^2)``, and every query a
zero: the distance of the longer vectors then falls exactly as the inner product
rises.  A subtree is skipped if the triangle inequality, with its bound
multiplied by ``factor``, puts it beyond the hits already found.  Factor 1 is
exact; larger factors skip more and may miss hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of vectors, as doubles, that one task holds in its tree.
SHARD_BYTES = 96 << 20
#: Shards of a small table, so that its search runs in parallel.
MIN_SHARDS = 8
#: Most vectors in a leaf; leaves are compared with queries by one matrix product.
LEAF = 512
#: Queries answered together.
QUERIES = 4096
#: Default relaxation: on random vectors in 64 dimensions, which no tree can part
#: well, it finds over 0.99 of the true neighbours.
FACTOR = 4.0


class Node(NamedTuple):
    """A subtree over rows ``start..end``: distances from its vantage point lie
    in ``near`` for the inner child and in ``far`` for the outer one."""

    start: int
    end: int
    point: np.ndarray | None = None
    near: tuple[float, float] = (0.0, 0.0)
    far: tuple[float, float] = (0.0, 0.0)
    inner: Node | None = None
    outer: Node | None = None


def _lengthened(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    square = np.einsum("ij,ij->i", vectors, vectors)
    top = float(square.max())
    return np.column_stack([vectors, np.sqrt(np.maximum(top - square, 0))]), top


class VantagePointTree:
    """A tree over the rows of ``vectors`` with their ``ids``.

    Of equal vectors only the ``k + 1`` smallest ids are kept: ties go to the
    smaller id and a query skips one row, its own, so no others can be hits."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, leaf: int = LEAF):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        _, group = np.unique(vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel(), return_inverse=True)
        order = np.argsort(group, kind="stable")
        first = np.searchsorted(group[order], group[order])
        kept = np.sort(order[np.arange(len(order)) - first <= k])
        self.k, self.leaf = k, leaf
        self.ids, self.vectors = ids[kept], vectors[kept]
        long, self.top = _lengthened(self.vectors.astype(np.float64))
        self.order = np.arange(len(kept))
        self.root = self._build(long, 0, len(kept))
        self.ids, self.vectors = self.ids[self.order], self.vectors[self.order]

    def _build(self, long: np.ndarray, start: int, end: int) -> Node:
        if end - start <= self.leaf:
            return Node(start, end)
        rows = self.order[start:end]
        # the row farthest from an arbitrary one: points at the edge part the others best
        point = long[rows[np.argmax(_distances(long[rows], long[rows[0]]))]]
        away = _distances(long[rows], point)
        half = len(rows) // 2
        by = np.argpartition(away, half)
        self.order[start:end] = rows[by]
        near, far = away[by[:half]], away[by[half:]]
        return Node(
            start, end, point, (near.min(), near.max()), (far.min(), far.max()),
            self._build(long, start, start + half), self._build(long, start + half, end),
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hits of every query as ``(query row, id, score)``, best first."""
        found = _Hits(self, query_ids, queries)
        everyone = np.arange(len(queries))
        self._descend(self.root, everyone, found)
        self._visit(self.root, everyone, found, factor)
        return found.result()

    def _descend(self, node: Node, rows: np.ndarray, found: _Hits) -> None:
        """Compares each query with the leaf it would lie in, for a first bound."""
        if not len(rows):
            return
        if node.point is None:
            found.compare(node, rows)
            return
        inside = found.distances(rows, node.point) <= (node.near[1] + node.far[0]) / 2
        self._descend(node.inner, rows[inside], found)
        self._descend(node.outer, rows[~inside], found)

    def _visit(self, node: Node, rows: np.ndarray, found: _Hits, factor: float) -> None:
        if not len(rows):
            return
        if node.point is None:
            found.compare(node, rows[found.home[rows] != node.start])
            return
        away = found.distances(rows, node.point)
        for child, (low, high) in ((node.inner, node.near), (node.outer, node.far)):
            bound = np.maximum(away - high, low - away)
            self._visit(child, rows[~(bound * factor > found.reach(rows))], found, factor)


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


class _Hits:
    """The best ``k`` hits so far of every query of a batch."""

    def __init__(self, tree: VantagePointTree, query_ids: np.ndarray, queries: np.ndarray):
        self.tree, self.query_ids = tree, query_ids
        self.queries = queries.astype(np.float64)
        self.square = np.einsum("ij,ij->i", self.queries, self.queries)
        self.scores = np.full((len(queries), tree.k), -np.inf)
        self.ids = np.full((len(queries), tree.k), np.iinfo(np.int64).max)
        self.home = np.full(len(queries), -1)

    def distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Distances of lengthened queries from a lengthened vector."""
        square = self.square[rows] + self.tree.top - 2 * (self.queries[rows] @ point[:-1])
        return np.sqrt(np.maximum(square, 0))

    def reach(self, rows: np.ndarray) -> np.ndarray:
        """The distance of each query's worst hit, with room for rounding."""
        square = self.square[rows] + self.tree.top - 2 * self.scores[rows, -1]
        return np.sqrt(np.maximum(square, 0)) * (1 + 1e-9) + 1e-9

    def compare(self, leaf: Node, rows: np.ndarray) -> None:
        if not len(rows):
            return
        self.home[rows] = np.where(self.home[rows] < 0, leaf.start, self.home[rows])
        vectors = self.tree.vectors[leaf.start : leaf.end].astype(np.float64)
        ids = self.tree.ids[leaf.start : leaf.end]
        product = self.queries[rows] @ vectors.T
        worst = self.scores[rows, -1]
        slack = 1e-9 * (1 + np.sqrt(self.square[rows] * self.tree.top))
        at, of = np.nonzero((product >= (worst - slack)[:, None]) & (ids[None, :] != self.query_ids[rows][:, None]))
        if not len(at):
            return
        # a matrix product may round equal vectors differently; this sum does not
        exact = np.concatenate([
            (self.queries[rows[at[i : i + 65536]]] * vectors[of[i : i + 65536]]).sum(1) for i in range(0, len(at), 65536)
        ])
        touched, at = np.unique(at, return_inverse=True)
        touched = rows[touched]
        k = self.tree.k
        row = np.concatenate([at, np.repeat(np.arange(len(touched)), k)])
        score = np.concatenate([exact, self.scores[touched].ravel()])
        hit = np.concatenate([ids[of], self.ids[touched].ravel()])
        order = np.lexsort((hit, -score, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = order[place < k]
        self.scores[touched] = score[best].reshape(-1, k)
        self.ids[touched] = hit[best].reshape(-1, k)

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, place = np.nonzero(self.scores > -np.inf)
        return row, self.ids[row, place], self.scores[row, place]


def usable(vector: str) -> Column:
    """Whether a vector can take part: it has a component other than zero, and
    none that is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The batches cut where the shard, the vector length or the side changes."""
    for batch in batches:
        keys = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            if end > start:
                yield tuple(keys[start].tolist()), batch.slice(start, end - start)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = FACTOR, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row
    of ``queries``: ``query_id, rank`` (from 1)``, vec_id, score``, ties to the
    smaller id.  Both tables have an integer ``key`` and an array ``vector``.

    A query never finds rows with its own key.  Rows whose key is null or whose
    vector is null, empty, zero or holds null or non-finite components take no
    part; a query meets only vectors of its own length.  A query row that is
    repeated is answered once; rows that share a key but not the vector are
    answered apart.  With fewer than ``k`` candidates all are returned, and an
    empty table gives no rows.  With ``factor`` 1 the result is exact."""
    def prepared(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(F.col("id").isNotNull() & usable("vector"))

    rows, asked = prepared(vectors), prepared(queries).distinct()
    size = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
    shards = max(MIN_SHARDS, -(-size * 8 // SHARD_BYTES))
    width = F.size("vector").alias("width")
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    parts = rows.select(shard, width, F.lit(0).alias("asks"), "id", F.lit(0).cast("long").alias("mark"), "vector")
    sent = asked.select(every, width, F.lit(1).alias("asks"), "id", F.xxhash64("vector").alias("mark"), "vector")
    stream = parts.union(sent).repartitionById(shards, "shard").sortWithinPartitions("shard", "width", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, tree = None, [], None
        for (shard, width, asks), part in _runs(batches):
            if at != (shard, width):
                at, held, tree = (shard, width), [], None
            ids, matrix = part.column("id").to_numpy(), _matrix(part.column("vector"))
            if not asks:
                held.append((ids, matrix))
                continue
            if held:
                tree = VantagePointTree(np.concatenate([i for i, _ in held]), np.concatenate([m for _, m in held]), k)
                held = []
            if tree is None:
                continue
            mark = part.column("mark").to_numpy()
            for i in range(0, len(ids), QUERIES):
                row, hit, score = tree.search(ids[i : i + QUERIES], matrix[i : i + QUERIES], factor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[i + row]), pa.array(mark[i + row]), pa.array(hit), pa.array(score)], ["query_id", "mark", "vec_id", "score"]
                )

    hits = stream.mapInArrow(run, "query_id long, mark long, vec_id long, score double")
    best = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
