"""Repeated runs against a search of every period, on made-up words."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from provtypes.llm import runs
from provtypes.llm.jobs import run_report

from .data import documents, odd_rows


def every_run(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def repetitive(rng, length):
    words, kinds = [], rng.choice([1, 2, 3, 5, 50])
    while len(words) < length:
        passage = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 16, 33]))]
        words += [passage[i % len(passage)] for i in range(rng.randrange(1, len(passage) * 6 + 2))]
    return words


def test_runs_of_repetitive_sequences():
    rng, total = random.Random(11), 0
    for _ in range(400):
        words = repetitive(rng, rng.choice([0, 10, 30, 90, 300]))
        want = every_run(words)
        assert [tuple(r) for r in runs.find_runs(np.array(words, np.int64)).tolist()] == want
        total += len(want)
    assert total > 100


def test_transform_gives_exact_products():
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 1000, (2, 3, 32))
    a[:, 16:] = b[:, 16:] = 0
    p = np.uint64(runs.PRIME)
    product = runs.restore(runs.transform(a.astype(np.uint64)) * runs.transform(b.astype(np.uint64)) % p)
    assert [np.convolve(x[:16], y[:16]).tolist() for x, y in zip(a, b)] == product[:, :31].tolist()


def test_hash_collisions_are_corrected():
    words = np.array([0, 1, 2] * 10 + [7, 8, 9] + [0, 1, 2] * 3)
    matcher = runs._Matcher(words)
    assert matcher.verified(3, 3, 0, 30) == (0, 30)
    assert matcher.verified(3, 3, 0, 39) == (0, 30)  # as if a hash had taken all words for equal


def test_a_long_periodic_text_takes_few_steps():
    assert runs.find_runs(np.arange(200_000) % 1000).tolist() == [[0, 200_000, 1000]]
    assert runs.find_runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]


def test_report_of_odd_and_repetitive_texts(spark):
    rng = random.Random(12)
    rows = odd_rows(rng)
    for i in range(60):
        gap = rng.choice([" ", "\n", " \t ", "  "])
        rows.append((100 + i, gap.join(f"w{n}É" for n in repetitive(rng, 200)), "en", "a"))
    got = run_report(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        words = [w.decode() for w in texts[r.doc_id].encode().split()]
        found = every_run(words) if len(words) < 1000 else []
        best = min(found, key=lambda f: (-Fraction(f[1], f[2]), f[0], f[2]), default=(None,) * 3)
        dropped = {w for s, n, q in found for w in range(s + q, s + n)}
        text = " ".join(w for i, w in enumerate(words) if i not in dropped)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in found)
        assert (r.n_runs, r.start, r.length, r.period) == (len(found), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if found else None)
        assert (r.runs_sha256, r.collapsed_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (lines, text))


def test_no_documents(spark):
    assert run_report(documents(spark, [])).count() == 0
