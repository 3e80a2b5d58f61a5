"""Near duplicates against a comparison of all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from provtypes.llm import simhash
from tests.llm.data import documents, odd_rows, random_text


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows: list[tuple[int, int]]) -> dict[int, int]:
    name = {fp: fp for _, fp in rows}
    for a in name:
        for b in name:
            if (a ^ b).bit_count() <= 4 and name[a] != name[b]:
                old, new = name[a], name[b]
                name.update({k: new for k, v in name.items() if v == old})
    least: dict[int, int] = {}
    for k, fp in rows:
        if k is not None:
            least[name[fp]] = min(least.get(name[fp], k), k)
    return {fp: least.get(name[fp]) for fp in name}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = odd_rows(rng)
    for i in range(60):
        words = random_text(rng, 220).split()
        for j in range(4):
            words[rng.randrange(len(words))] = f"new{i}{j}"
            rows.append((100 + 4 * i + j, " ".join(words), "en", "a"))
    got = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    want = [(r[0], plain_fingerprint(r[1])) for r in rows]
    assert sorted((r[0] or 0, r["fp"] % 2**64) for r in got) == sorted((k or 0, fp) for k, fp in want)
    component = plain_components(want)
    assert len({c for c in component.values()}) < len(component)
    assert all(r["component"] == component[r["fp"] % 2**64] for r in got)


def test_keys_find_every_pair_within_four_bits():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 2**63, 3000, np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(b)).astype(np.uint64)
    ra, ka = simhash.fingerprint_keys(a)
    rb, kb = simhash.fingerprint_keys(b)
    shared = set(zip(ra.tolist(), ka.tolist())) & set(zip(rb.tolist(), kb.tolist()))
    assert {i for i, _ in shared} == set(range(len(a)))


def test_large_bucket_keeps_chains_together():
    chain = np.array([(1 << i) - 1 for i in range(0, 40, 4)] + [2**64 - 1], np.uint64)
    a, b = simhash.bucket_links(np.zeros(40 + len(chain), np.int64), np.concatenate((np.repeat(chain[:1], 40), chain)), 4)
    linked = {int(x) for x in a} | {int(x) for x in b}
    assert linked == {int(x) for x in chain[:-1]}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, odd_rows(random.Random(3)))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] or 0 for r in kept.collect()) == [0, 1, 4, 6, 7]
    assert simhash.drop_near_duplicates(docs.where(F.lit(False))).count() == 0


def test_rows_that_share_a_key_or_have_none(spark):
    rng = random.Random(8)
    one, two, three = (random_text(rng, 60) for _ in range(3))
    docs = documents(spark, [(1, one, "en", "a"), (1, two, "en", "a"), (2, two, "en", "a"), (3, one, "en", "b"), (None, three, "en", "a"), (None, three, "en", "a"), (None, one, None, "a")])
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=repr) == sorted([(1, one), (1, two), (None, three)], key=repr)
