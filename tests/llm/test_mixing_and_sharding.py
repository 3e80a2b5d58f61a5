"""Source mixes and K-d shards on small tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from provtypes.llm import mixing, sharding
from provtypes.llm.text import word_count
from tests.llm.data import documents, odd_rows


def plain_targets(sizes: dict[str, int], weights: dict[str, float]) -> dict[str, float]:
    total, full, left = float(sum(sizes.values())), {}, dict(sizes)
    while left:
        share = (total - sum(full.values())) / sum(weights[s] for s in left)
        over = {s: 3.0 * n for s, n in left.items() if weights[s] * share > 3.0 * n}
        if not over:
            return full | {s: weights[s] * share for s in left}
        full |= over
        left = {s: n for s, n in left.items() if s not in over}
    return full


@pytest.mark.parametrize("seed", range(3))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i:02}": rng.choice([0, 3, 40, 900, 20000]) for i in range(12)}
    weights = {s: float(i % 3 + 1) for i, s in enumerate(sorted(sizes))}
    table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(mixing.cycled_weights(table)).collect()}
    assert got == pytest.approx(plain_targets(sizes, weights))


def test_copies_follow_the_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randrange(1, 30), "en", rng.choice(["hot"] * 6 + ["a", "b", None])) for i in range(4000)]
    docs = documents(spark, rows).withColumn("size", word_count(F.col("text")))
    targets = mixing.source_targets(mixing.cycled_weights(mixing.source_sizes(docs)))
    runs = [{r["doc_id"]: (r["source"], r["size"], r["copies"], r["target"]) for r in mixing.systematic_copies(docs.repartition(n), targets).collect()} for n in (3, 7)]
    assert runs[0] == runs[1] and len(runs[0]) == len(rows)
    taken, target = Counter(), {}
    for source, size, copies, t in runs[0].values():
        assert 0 <= copies <= 3
        taken[source] += size * copies
        target[source] = t
    assert all(abs(taken[s] - target[s]) < 100 for s in target)


def test_mix_of_odd_rows(spark):
    docs = documents(spark, odd_rows(random.Random(1)))
    assert mixing.mixed(docs, word_count(F.col("text"))).columns == docs.columns
    assert mixing.mixed(docs.where(F.lit(False)), word_count(F.col("text"))).count() == 0


def shards(docs, n):
    size = (F.length(F.coalesce("text", F.lit(""))) + 1).cast("long")
    rows = docs.select("doc_id", "text", size.alias("bytes"))
    tree = sharding.kd_tree(rows, [F.col("bytes"), F.length("text")], F.col("bytes"), F.col("text"), F.col("doc_id"), shards=n)
    return sharding.with_slots(tree.assign(rows), "doc_id", rows.count() // n).collect()


def test_shards_weigh_the_same_and_slots_have_no_gaps(spark):
    rng = random.Random(4)
    rows = [(i, "x" * rng.choice([5, 5, 5, rng.randrange(200)]), "en", "a") for i in range(6000)]
    got = shards(documents(spark, rows), 5)
    assert len(got) == len(rows)
    weights = Counter()
    slots: dict[int, list[int]] = {}
    for r in got:
        weights[r["shard"]] += r["bytes"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(weights) == set(range(5))
    assert max(weights.values()) - min(weights.values()) < 0.03 * sum(weights.values()) / 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows_all_get_a_shard(spark):
    docs = documents(spark, odd_rows(random.Random(2)))
    assert len(shards(docs, 4)) == docs.count()
    assert shards(docs.where(F.lit(False)), 4) == []


def test_an_earlier_shard_column_is_replaced(spark):
    rows = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("before").alias("shard"))
    tree = sharding.kd_tree(rows, [F.col("doc_id") * 1.0], F.lit(1), F.col("doc_id"), F.col("doc_id"), shards=4)
    placed = tree.assign(rows)
    assert placed.columns == ["doc_id", "shard"]
    assert Counter(r.shard for r in placed.collect()) == {n: 50 for n in range(4)}
    assert tree.assign(rows.limit(0)).count() == 0
