"""The whole pipeline on a small corpus with odd rows, made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.data import documents, odd_rows, random_text


def test_all_stages_on_odd_rows(spark, scratch_dir):
    rng = random.Random(9)
    words = {"en": ["the", "and", "river", "house", "walks"], "de": ["der", "und", "strasse", "haus", "geht"]}
    text = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice(["", str(rng.randrange(900))]) for _ in range(80))
    rows = odd_rows(rng) + [(100 + i, text("de" if i % 3 else "en"), "de" if i % 3 else "en", f"s{i % 4}") for i in range(120)]
    passage = random_text(rng, 40)
    rows += [(300, passage, "en", "s1"), (301, rows[20][1], "en", "s2"), (9, "another text with the same number as the next", "en", "s1"), (9, text("en"), "en", "s1")]
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialise(stage(spark, docs, scratch_dir), name)
        kept[name] = docs.select("doc_id", "text").collect()
        assert docs.columns[:9] == ["doc_id", "text", "lang", "source", "n_chars", "items", "size", "row", "shard"]
    texts = {name: [r.text for r in found] for name, found in kept.items()}
    assert len(texts["language"]) == len(rows) - 4  # null, empty, blank and without a letter
    assert len(texts["near_duplicates"]) == len(set(texts["near_duplicates"])) and set(texts["near_duplicates"]) == set(texts["language"])
    assert set(texts["near_duplicates"]) - set(texts["benchmarks"]) == {passage}
    assert set(texts["mix"]) <= set(texts["benchmarks"]) and sorted(texts["shards"]) == sorted(texts["mix"])
    assert {r.shard for r in docs.select("shard").collect()} <= set(range(corpus_pipeline.SHARDS))
