"""Nearest neighbours against all inner products, on vectors made up for the test."""

import math
import random

from provtypes.llm import jobs, neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string, shard string, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "own", "own", "own") for i, v in rows], SCHEMA)


def usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)


def brute(rows, queries, k):
    known = [(i, v) for i, v in rows if i is not None and usable(v)]
    out = set()
    for q, a in {(q, tuple(v)) for q, v in queries if q is not None and usable(v)}:
        near = sorted((-sum(x * y for x, y in zip(a, v)), i) for i, v in known if i != q and len(v) == len(a))
        out |= {(q, n + 1, i, round(-s, 6)) for n, (s, i) in enumerate(near[:k])}
    return out


def found(df):
    rows = [(r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def small_vectors(seed, n):
    """Small whole numbers, so that scores are exact and often tied."""
    rng = random.Random(seed)
    return [(i, [float(rng.randrange(-3, 4)) for _ in range(6)]) for i in range(n)]


def test_exact_search_with_ties_copies_and_odd_rows(spark):
    rows = small_vectors(1, 1500) + [(i, [1.0, 2.0, 0.0, 0.0, 1.0, 3.0]) for i in range(2000, 2600)]
    odd = [
        (3000, None), (3020, []), (3040, [0.0] * 6), (3060, [1.0, None, 0.0, 0.0, 0.0, 1.0]), (3080, [math.nan] + [1.0] * 5),
        (3100, [math.inf] + [1.0] * 5), (None, [1.0] * 6), (3120, [5.0, 1.0]), (3140, [2.0, 2.0]), (3160, [9.0, 9.0, 9.0]),
    ]
    rows += odd
    queries = [r for r in rows if r[0] is None or r[0] % 20 == 0]
    got = neighbours.nearest(table(spark, rows), table(spark, queries + queries[:5]), 20, factor=1)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert found(got) == brute(rows, queries, 20)


def test_empty_tables(spark):
    some, none = table(spark, small_vectors(2, 30)), table(spark, [])
    assert neighbours.nearest(none, some).count() == neighbours.nearest(some, none).count() == 0


def test_relaxed_search_finds_nearly_all(spark, mid_dir):
    import numpy as np

    rows = spark.read.parquet(f"{mid_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    asked = ids % 20 == 0
    scores = np.where(ids[asked][:, None] == ids[None, :], -np.inf, vectors[asked] @ vectors.T)
    true = {(q, i) for q, row in zip(ids[asked], scores) for i in ids[np.argsort(-row)[:20]]}
    got = {(r.query_id, r.vec_id) for r in jobs.nearest_vectors(spark, mid_dir).collect()}
    assert len(got) == len(true) and len(got & true) >= 0.95 * len(true)


def test_pruning_skips_far_clusters_and_loses_nothing():
    import numpy as np

    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 8)) * 50
    vectors = np.repeat(centres, 100, 0) + rng.normal(size=(4000, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids = np.arange(4000)
    tree = neighbours.VantagePointTree(ids, vectors, 10, leaf=64)
    seen = []
    compare = neighbours._Hits.compare

    class Counting(neighbours._Hits):
        def compare(self, leaf, rows):
            seen.append(len(rows) * (leaf.end - leaf.start))
            compare(self, leaf, rows)

    original, neighbours._Hits = neighbours._Hits, Counting
    try:
        row, hit, score = tree.search(ids[:200], vectors[:200], 1.0)
    finally:
        neighbours._Hits = original
    scores = vectors[:200] @ vectors.T
    scores[np.arange(200), ids[:200]] = -np.inf
    assert np.allclose(-np.sort(-scores, 1)[:, :10].ravel(), score)
    assert sum(seen) < 0.3 * 200 * 4000
