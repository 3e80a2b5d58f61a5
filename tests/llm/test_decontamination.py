"""Contamination against a plain search for every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from provtypes.llm.decontaminate import contamination
from tests.llm.data import documents, odd_rows, random_text


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_hits(text: str | None, items: list[tuple]) -> tuple[int, int, list[str], bool]:
    own, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        w = plain_words(passage)
        n = min(len(w), 13)
        for i in range(len(w) - n + 1 if n else 0):
            for at in range(len(own) - n + 1):
                if own[at : at + n] == w[i : i + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_equals_plain_search(spark):
    rng = random.Random(5)
    items = [(i, random_text(rng, rng.choice([1, 5, 12, 13, 14, 40]), 4000)) for i in range(25)] + [(30, None), (31, ""), (3, "x y " * 20)]
    rows = odd_rows(rng)[:3] + [(6, "one", None, "a"), (6, "one", None, "a"), (8, "x y " * 30, None, None)]
    for i in range(60):
        passage = items[rng.randrange(25)][1].split()
        start = rng.randrange(len(passage)) // 2
        cited = " ".join(passage[start : start + rng.randrange(1, 40)])
        cited = cited.upper() if i % 4 == 0 else cited.replace("W", "w")
        rows.append((50 + i, random_text(rng, rng.randrange(300), 4000) + "\n" + cited + " " + random_text(rng, 20, 4000), "en", "a"))
    docs = documents(spark, rows)
    got = contamination(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert got.columns == [c for c in docs.columns if c != "items"] + ["n_words", "n_hit", "items", "contaminated"]
    found = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got.collect())
    assert found == sorted((r[0], *plain_hits(r[1], items)) for r in rows)
    assert sum(r[4] for r in found) > 5


def test_empty_benchmark_and_empty_documents(spark):
    docs = documents(spark, odd_rows(random.Random(1)))
    none = spark.createDataFrame([], "item_id int, text string")
    assert contamination(docs, none).where("contaminated or n_hit > 0").count() == 0
    assert contamination(docs.where(F.lit(False)), none).count() == 0
