"""Search against scoring every document; tool calls on hand-written cases."""

from __future__ import annotations

import json
import math
import random
import re
from collections import Counter

import pytest

from provtypes.llm import jobs, search
from provtypes.llm.toolcalls import call_steps, link_tool_calls
from tests.llm.data import documents, odd_rows


def plain_search(rows, queries, k):
    docs = [(key, Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))) for key, text in rows if key is not None]
    mean = sum(sum(c.values()) for _, c in docs) / len(docs)
    df = Counter(w for _, c in docs for w in c)
    found = {}
    for q, text in queries:
        scores = []
        for key, c in docs:
            score = 0.0
            for w, n in Counter(text.lower().split()).items():
                if w in c:
                    idf = math.log(1 + (len(docs) - df[w] + 0.5) / (df[w] + 0.5))
                    score += n * idf * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
            scores.append((-round(score, 9), key))
        found[q] = [(key, -s) for s, key in sorted(scores)[:k] if s < 0]
    return found


@pytest.mark.parametrize("shard_bytes", [2_000, 1 << 20])
def test_equals_scoring_everything(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(search, "POSTINGS", 4)
    rng = random.Random(8)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 500}"
    rows = [r[:2] for r in odd_rows(rng)] + [(100 + i, " ".join(word() for _ in range(rng.randrange(1, 60)))) for i in range(400)]
    queries = [(i, " ".join(word() for _ in range(rng.randrange(1, 8)))) for i in range(60)] + [(99, "nowhere")]
    docs = documents(spark, [(*r, None, None) for r in rows]).repartition(3)
    got = {q: [] for q, _ in queries}
    for r in search.search(docs, spark.createDataFrame(queries, "query_id long, text string"), 7).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["doc_id"], r["score"]))
    for q, want in plain_search(rows, queries, 7).items():
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in want])
        assert {k for k, s in got[q] if s > want[-1][1] + 1e-6} == {k for k, s in want if s > want[-1][1] + 1e-6} if want else not got[q]


def test_related_documents_count_every_word(spark, scratch_dir):
    rng = random.Random(3)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 900}"
    rows = [(i, " ".join(word() for _ in range(rng.randrange(60, 200)))) for i in range(301)]
    rows += [(1000 + i, rows[i][1]) for i in range(40)]
    documents(spark, [(*r, None, None) for r in rows]).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {}
    for r in jobs.related_documents(spark, scratch_dir).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["doc_id"], r["score"]))
    want = plain_search(rows, [r for r in rows if r[0] % 100 == 0], 10)
    assert {q: [key for key, _ in hits] for q, hits in got.items()} == {q: [key for key, _ in hits] for q, hits in want.items()}
    for q, hits in want.items():
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in hits])


@pytest.mark.parametrize("common", [0.02, 0.5, 1])
def test_long_queries_are_scored_in_blocks(spark, monkeypatch, common):
    for name, value in {"SHARD_BYTES": 40_000, "COMMON": common, "CELLS": 2_000, "ADDED": 5_000}.items():
        monkeypatch.setattr(search, name, value)
    rng = random.Random(5)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 900}"
    rows = [(i, " ".join(word() for _ in range(rng.randrange(40, 90)))) for i in range(300)]
    # one text is there so often that all of its copies tie, in every shard
    rows += [(1000 + i, rows[7][1]) for i in range(260)]
    rng.shuffle(rows)
    queries = [r for r in rows if r[0] < 30]
    got = {}
    for r in search.search(documents(spark, [(*r, None, None) for r in rows]).coalesce(1), spark.createDataFrame(queries, "query_id long, text string"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["doc_id"], r["score"]))
    want = plain_search(rows, queries, 5)
    assert {q: [key for key, _ in hits] for q, hits in got.items()} == {q: [key for key, _ in hits] for q, hits in want.items()}
    assert [s for q in want for _, s in got[q]] == pytest.approx([s for hits in want.values() for _, s in hits])


TOOLS = [("find", "q", "string", True), ("find", "n", "integer", False), ("now", None, None, None)]


def test_links_orders_and_checks(spark):
    calls = [
        (1, 1, "a", "find", '{"q": "x", "n": 2}', ["b"]), (1, 3, "b", "now", None, []), (1, 5, "c", "find", '{"n":"2","z":1}', ["a"]),
        (2, 1, "a", "find", '{"n": 1, "q": "é"}', []), (2, 1, "a", "find", '{"n": 1, "q": "é"}', []), (2, 3, "b", "gone", "{}", ["a"]),
        (3, 1, "a", "find", "{broken", ["b"]), (3, 2, "b", "find", "[1]", ["a"]), (3, 4, None, "now", "{}", None), (None, 1, "a", "now", "{}", []),
    ]
    results = [(1, 2, "a", "r1"), (1, 9, "a", "later"), (1, 4, "b", None), (2, 0, "a", "early"), (2, 5, "zz", "lost")]
    rows = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, turn int, call_id string, content string"),
        spark.createDataFrame(TOOLS, "name string, parameter string, type string, required boolean"),
    ).collect()
    got = {(r["conv_id"], r["call_id"]): r for r in rows}
    assert len(got) == len(rows) == 10
    assert [got[1, c]["step"] for c in "bac"] == [0, 1, 2]
    assert [got[2, c]["step"] for c in "ab"] == [0, 0]
    problems = {k: r["problems"] for k, r in got.items()}
    assert problems[1, "a"] == problems[1, "b"] == []
    assert problems[1, "c"] == ["no result", "missing: q", "not integer: n", "unknown: z"]
    assert problems[2, "a"] == ["result before call"]
    assert problems[2, "b"] == ["no result", "tool not declared"]
    assert problems[2, "zz"] == ["no call"]
    assert problems[3, "a"] == ["no result", "circular needs", "arguments are not JSON"]
    assert problems[3, "b"] == ["no result", "circular needs", "arguments are not an object"]
    assert problems[3, None] == ["no identifier", "no result"]
    assert got[2, "a"]["call_json"] == '{"arguments":{"n":1,"q":"é"},"id":"a","name":"find","type":"tool_call"}'
    assert json.loads(got[1, "b"]["result_json"]) == {"content": None, "id": "b", "type": "tool_result"}


def plain_steps(needs):
    """Steps of one conversation's calls: the longest chain of needs, none in circles."""
    steps = {}
    while ready := {c: 1 + max((steps[n] for n in own), default=-1) for c, own in needs.items() if c not in steps and all(n in steps for n in own)}:
        steps.update(ready)
    return {c: steps.get(c) for c in needs}


def test_steps_are_the_longest_chains_of_needs(spark):
    rng = random.Random(5)
    rows, want = [], {}
    for conv in range(120):
        n = rng.randrange(1, 12)
        reach = rng.choice([1, 2, n])  # chains, ladders, anything
        needs = {c: {d for d in rng.sample(range(n), rng.randrange(min(3, n) + 1)) if c < d <= c + reach or rng.random() < 0.03} for c in range(n)}
        if any(d >= c for c, own in needs.items() for d in own):
            want |= {(conv, str(c)): s for c, s in plain_steps(needs).items()}
        else:
            want |= {(conv, str(c)): 0 for c in needs}
        rows += [(conv, c, str(c), [str(d) for d in own] + ["elsewhere"]) for c, own in needs.items()]
    got = call_steps(spark.createDataFrame(rows, "conv_id long, turn int, call_id string, needs array<string>")).collect()
    assert len(got) == len(want) and {(r.conv_id, r.call_id): r.step for r in got} == want


def test_a_chain_of_a_thousand_calls(spark):
    calls = [(1, t, str(t), [str(t + 1)]) for t in range(1000)]
    got = call_steps(spark.createDataFrame(calls, "conv_id long, turn int, call_id string, needs array<string>")).collect()
    assert {int(r.call_id): r.step for r in got} == {t: 999 - t for t in range(1000)}


def test_no_tool_calls(spark):
    empty = link_tool_calls(
        spark.createDataFrame([], "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame([], "conv_id long, turn int, call_id string, content string"),
        spark.createDataFrame([], "name string, parameter string, type string, required boolean"),
    )
    assert empty.count() == 0
