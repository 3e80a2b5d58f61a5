"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's fingerprint has 64 bits; bit *i* is set if it is set in more than
half of the hashes of the document's word shingles.  Documents whose
fingerprints differ in few bits are linked, and linked documents form
components.

Candidates come from fuzzy hashing with the perfect binary Golay code of
length 23.  A fingerprint is cut into three segments of at most 23 bits.  A
segment's keys are the code words within 4 bits of it: one, or six where the
nearest is 3 bits away.  Two segments that differ in at most 2 bits always
share a key.  With at most 4 differing bits overall, at least two of the three
segments differ in at most 2 (three or more in two segments would be six), so
joining on a pair of segment keys finds every link; each candidate is then
verified on the whole fingerprint.

Only distinct fingerprints are joined, so copies cost nothing, and a bucket of
many fingerprints reports the links that hold it together instead of all its
pairs.  Buckets that a sample shows to be large are dealt out as pairs of
blocks over many tasks; the sample decides the layout only, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provtypes.llm.components import connected_components
from provtypes.llm.text import LOWER, byte_text, pieces
from provtypes.operators.lineage import materialise

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, generator of the (23, 12) Golay code.
GENERATOR = 0b101011100011
#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The most differing bits that the keys cover.
MOST_BITS = 4
#: Buckets expected to hold more fingerprints than this are split.
BLOCK = 8192
SAMPLE = 1 / 64


# --------------------------------------------------------------- fingerprints


def fingerprint(data: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The fingerprint of one text given as UTF-8 bytes, as unsigned integer.

    A-Z are lower-cased; shingles are runs of ``shingle`` words joined by a
    space, repeats included; a text of fewer words is one shingle and a text
    without words has fingerprint 0."""
    ones, total, rest = np.zeros(64, np.int64), 0, []
    for piece in pieces(data):
        words = rest + piece.translate(LOWER).split()
        if len(words) < shingle:
            rest = words
            continue
        rest = words[len(words) - shingle + 1 :]
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
        ones += _ones([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in spans])
        total += len(words) - shingle + 1
    if not total:
        if not rest:
            return 0
        ones, total = _ones([xxhash.xxh64_intdigest(b" ".join(rest), seed)]), 1
    return int(np.packbits(ones * 2 > total).view(np.uint64)[0])


def _ones(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit set, in the order of ``unpackbits``."""
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i : i + (1 << 16)], np.uint64)
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return total


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``key, fp`` of every row of ``docs``; ``fp`` is the fingerprint as a
    signed long.  A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["key", "fp"])

    rows = docs.select(F.col(key).alias("key"), byte_text(F.col(text)).alias("text"))
    return rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, fp long").withColumnRenamed("key", key)


# ----------------------------------------------------------------- Golay keys


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the generator: 11 bits."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GENERATOR << (bit - 11))
    return words


@cache
def error_patterns() -> np.ndarray:
    """For each syndrome the bits to flip to reach each code word within 4
    bits; rows with a single code word are filled up with -1."""
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        flips = np.array([sum(1 << i for i in c) for c in combinations(range(23), weight)], np.int64)
        for s, flip in zip(syndrome(flips).tolist(), flips.tolist()):
            found[s].append(flip)
    return np.array([x + [-1] * (6 - len(x)) for x in found], np.int64)


def segment_keys(segment: np.ndarray) -> np.ndarray:
    """Code-word numbers (12 bits) near each segment, six columns, -1 for none."""
    flips = error_patterns()[syndrome(segment)]
    return np.where(flips < 0, -1, (segment[:, None] ^ flips) >> 11)


def fingerprint_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All join keys of the fingerprints: positions in ``fps``, and keys made of
    the number of the segment pair and the two code-word numbers."""
    near = [segment_keys((fps >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)) for at, width in SEGMENTS]
    rows, keys = [], []
    for n, (a, b) in enumerate(combinations(range(3), 2)):
        left, right = near[a][:, :, None], near[b][:, None, :]
        there = (left >= 0) & (right >= 0)
        rows.append(np.nonzero(there)[0])
        keys.append((n << 24 | left << 12 | right)[there])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(fps: DataFrame) -> DataFrame:
    """``key int, fp long``: one row for each key of each fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = b.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(fp), 4096):
                part = fp[i : i + 4096]
                rows, keys = fingerprint_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(part[rows])], ["key", "fp"])

    return fps.mapInArrow(run, "key int, fp long")


# ---------------------------------------------------------------------- links


def holding_links(fps: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``bits`` that connect whatever is connected among distinct
    fingerprints: a breadth-first search that compares blocks and reports one
    link for each fingerprint it reaches."""
    left, ends = fps, ([], [])
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            reached = np.full(len(left), -1)
            for i in range(0, len(front), 256):
                near = np.bitwise_count(front[i : i + 256, None] ^ left[None, :]) <= bits
                reached = np.where(near.any(0), near.argmax(0) + i, reached)
            hit = reached >= 0
            ends[0].append(front[reached[hit]])
            ends[1].append(left[hit])
            front, left = left[hit], left[~hit]
    empty = [np.empty(0, fps.dtype)]
    return np.concatenate(ends[0] or empty), np.concatenate(ends[1] or empty)


def bucket_links(key: np.ndarray, fps: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside runs of equal ``key``.  Short runs are compared at once by
    shifting the arrays against each other, long ones one at a time."""
    edge = np.flatnonzero(np.diff(key)) + 1
    start, stop = np.concatenate(([0], edge)), np.concatenate((edge, [len(key)]))
    long_runs = stop - start > 16
    short = np.repeat(~long_runs, stop - start)
    a, b = [], []
    k, f = key[short], fps[short]
    for shift in range(1, 16):
        same = k[shift:] == k[:-shift]
        if not same.any():
            break
        x, y = f[:-shift][same], f[shift:][same]
        near = np.bitwise_count(x ^ y) <= bits
        a.append(x[near])
        b.append(y[near])
    for i, j in zip(start[long_runs].tolist(), stop[long_runs].tolist()):
        x, y = holding_links(np.unique(fps[i:j]), bits)
        a.append(x)
        b.append(y)
    empty = [np.empty(0, fps.dtype)]
    return np.concatenate(a or empty), np.concatenate(b or empty)


def fingerprint_links(fps: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """``a, b``: links between the distinct fingerprints in column ``fp`` that
    connect every two fingerprints joined by a chain of steps of at most
    ``bits`` differing bits."""
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"the keys cover 0 to {MOST_BITS} differing bits, not {bits}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, fp = np.empty(0, np.int64), np.empty(0, np.uint64)
        for b in batches:
            own = b.column(0).to_numpy(zero_copy_only=False)
            key = np.concatenate((key, own))
            fp = np.concatenate((fp, b.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            if len(key) < 1 << 16 or key[0] == key[-1]:
                continue
            done = int(np.searchsorted(key == key[-1], True))  # the last run may go on
            yield links(key[:done], fp[:done])
            key, fp = key[done:], fp[done:]
        if len(key):
            yield links(key, fp)

    def links(key: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        a, b = bucket_links(key, fp, bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keyed = _keyed(fps.select("fp"))
    large = (
        _keyed(fps.select("fp").sample(SAMPLE, 7)).groupBy("key").count()
        .select("key", F.ceil(F.col("count") / SAMPLE / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    )
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    dealt = (
        keyed.join(large, "key", "left")
        .withColumn("own", F.coalesce(own, F.lit(0)))
        .withColumn("other", F.explode(F.expr("sequence(0, coalesce(blocks, 1) - 1)")))
        .select(
            (F.col("key").cast("long") * (1 << 32) + F.least("own", "other") * (1 << 16) + F.greatest("own", "other")).alias("bucket"),
            "fp",
        )
    )
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, bits: int = MOST_BITS) -> DataFrame:
    """``key, fp, component``: every row of ``docs`` with its fingerprint and
    the smallest ``key`` among the documents it is linked to, directly or over
    others, itself included.

    Null texts count as empty and all empty texts share fingerprint 0.  Rows
    with a null key are grouped like any other but never name a group, unless
    the group has no other key.  Repeated rows stay.  An empty table gives an
    empty result."""
    marked = materialise(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = materialise(marked.groupBy("fp").agg(F.min(key).alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, bits))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component"))
    return marked.join(rooted.join(names, "root").select("fp", "component"), "fp").select(key, "fp", "component")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row for each near-duplicate group: the one with the
    smallest ``key``, a null one last, and among rows that share it the one with the
    smallest hash of the text.  So different texts with one key are each judged for
    themselves, and of repeated rows one stays."""
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    marked = docs.withColumn("_row", row)
    groups = near_duplicate_groups(marked, "_row", text, shingle, bits)
    keep = groups.where(F.col("_row") == F.col("component")).select("_row").distinct()
    return marked.join(keep, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)
