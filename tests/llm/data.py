"""Small document tables for the tests, made up word by word."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, items string, size string, row string, shard string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``(doc_id, text, lang, source)`` with columns whose names operators use."""
    return spark.createDataFrame([(*r, len(r[1] or ""), "own", "own", "own", "own") for r in rows], SCHEMA)


def random_text(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Invented words with separators of several kinds."""
    return "".join(f"{'WwÉé'[rng.randrange(4)]}o{rng.randrange(vocabulary)}{rng.choice([' ', ', ', chr(10), '  '])}" for _ in range(words))


def odd_rows(rng: random.Random) -> list[tuple]:
    """Null, empty, blank, long, tied and repeated texts and null columns."""
    long = random_text(rng, 6000)
    return [
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", "a"), (4, long, "en", "b"), (5, long, "en", None),
        (6, "one", None, "a"), (6, "one", None, "a"), (7, "1234 !?", "de", "c"), (None, "no key here at all", "en", "a"),
    ]
