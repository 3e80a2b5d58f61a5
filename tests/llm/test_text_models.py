"""Language, quality and personal data on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from provtypes.llm import language, pii, quality
from tests.llm.data import documents, odd_rows

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["sch", "ein", "ung", "ver", "ß"], "cc": ["ción", "el", "ado", "rr", "ñ"]}


def text_in(lang: str, rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


# ------------------------------------------------------------------ language


@settings(max_examples=40, deadline=None)
@given(st.text("ab ", min_size=1, max_size=60), st.text("abc ", max_size=60))
def test_phrases_are_longest_matches(sample, text):
    machine = language.parser(language.reduced(sample.encode()))
    known, rest = language.reduced(sample.encode()).tobytes(), language.reduced(text.encode()).tobytes()
    want = 0
    while rest:
        n = 1
        while n < len(rest) and rest[: n + 1] in known:
            n += 1
        rest, want = rest[n:], want + 1
    counts, sizes = language.phrase_counts([machine], [text.encode()])
    assert counts[0, 0] == want or not sizes[0]


def test_held_out_languages(spark):
    rng = random.Random(1)
    rows = [(i, text_in(lang, rng, rng.randrange(3, 80)), lang, "a") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    docs = documents(spark, rows)
    got = language.identify(docs, docs.where("doc_id < 200"), ["doc_id", "lang"]).where("doc_id >= 200").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got)


def test_texts_without_language(spark):
    docs = documents(spark, odd_rows(random.Random(2)))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, docs).collect()}
    assert [got[i] for i in (1, 2, 3, 7)] == ["und"] * 4 and got[4] != "und"
    assert {r["lang_pred"] for r in language.identify(docs, docs.where(F.lit(False))).collect()} == {"und"}
    assert language.identify(docs.where(F.lit(False)), docs).count() == 0


# ------------------------------------------------------------------- quality


def test_held_out_quality(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        good, words = rng.random() < 0.8, text_in("aa", rng, rng.randrange(5, 90)).split()
        poor = [" ".join(w + "$$" for w in words), " ".join(words[:1] * len(words)), "!! ".join(words).upper()]
        rows.append((i, " ".join(words) if good else poor[i % 3], "aa", "a"))
        labels.append((i, int(good)))
    docs = documents(spark, rows)
    model = quality.fit_quality(docs.where("doc_id < 250"), spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, model).collect()}
    assert np.mean([(scores[i] >= quality.ACCEPT) == bool(q) for i, q in labels[250:]]) > 0.95


def test_quality_of_odd_rows(spark):
    docs = documents(spark, odd_rows(random.Random(4)))
    model = quality.fit_quality(docs, spark.createDataFrame([(4, 1), (None, 0), (9, None)], "doc_id long, quality int"))
    assert [r["score"] for r in quality.quality_scores(docs, model).collect()] == [quality.ACCEPT] * docs.count()


# ------------------------------------------------------------- personal data

# invented addresses and numbers, some valid by their checksum
PARTS = ["a.b@c.de", "x@y", "@", "a@b@c.d.e-f", "10.1.2.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "1 2", "+1 (202) 555-0147", "+12", "+49..", "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "GB00WEST12345698765432", " ", ",", "é", "7", "."]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: [int(c) for c in m[0] if c.isdigit()]
    luhn = lambda d: sum(sum(map(int, str(x * (1 + i % 2)))) for i, x in enumerate(reversed(d))) % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_base_spans_equal_plain_patterns(text):
    assert [s[:3] for s in pii.spans(text) if s[0] != "iban"] == plain_spans(text)


def test_checksums_and_context():
    text = "my bank account GB82 WEST 1234 5698 7654 32 AND more, not GB00WEST12345698765432"
    assert [(s[0], text[s[1] : s[2]], s[3]) for s in pii.spans(text)] == [("iban", "GB82 WEST 1234 5698 7654 32", 1.0)]


def test_long_runs_take_linear_time(spark):
    rows = [(1, "a" * 300_000, None, None), (2, "1" * 300_000, None, None), (3, "1." * 100_000, None, None), (4, "@" * 200_000 + "a@" * 50_000, None, None), (5, None, None, None)]
    got = pii.personal_data(documents(spark, rows)).collect()
    assert {r["doc_id"]: {s["kind"] for s in r["spans"]} for r in got} == {1: set(), 2: set(), 3: {"ip"}, 4: set(), 5: set()}


def test_addresses_with_many_zeros():
    zeros = "0" * 5000
    assert pii.spans(f"host {zeros}.1.2.3 or {zeros}9.1.2.3 or 1{zeros}.1.2.3") == [("ip", 5, 5011, 0.6), ("ip", 5015, 10022, 0.5)]


def test_repetition_does_not_depend_on_length(monkeypatch):
    """Different words stay different, however many there are."""
    monkeypatch.setattr(quality, "WINDOW", 100)
    text = lambda n: " ".join(f"w{i}" for i in range(n)).encode()
    assert quality.features(text(1050))[9] == quality.features(text(90))[9] == 0
    assert quality.features(b"w " * 1000)[9] == 0.99
