"""Runs of repeated passages inside a text.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical), at least ``max(MIN_WORDS, MIN_TIMES * q)`` words long, that
no neighbouring word extends.

A run of period ``q`` holds a whole aligned block of ``B`` words, for the power
of two ``B <= q < 2B``, and its repetition ``q`` words later.  So at each scale
``B`` every block is compared with all places less than ``2B`` words later: the
sum of squared differences of word numbers is a convolution, computed exactly in
whole numbers by a number-theoretic transform, and is zero where the block
occurs.  Those distances are extended to the longest stretch that keeps the
period, first by hashes and then verified word by word.

Blocks with a word that doesn't come again within ``2B`` words can't occur there
and are not transformed; in ordinary text that leaves few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provtypes.llm.text import byte_text, pieces

MIN_WORDS = 24
MIN_TIMES = 3

#: The smallest scale also serves all shorter periods: a run of ``MIN_WORDS``
#: words and a period below 8 still holds an aligned block of 8 and its repetition.
SMALLEST = 8
#: A prime with roots of unity of order 2^27, and one of its generators.
PRIME, GENERATOR = 2013265921, 31
#: Words transformed at once.
CHUNK = 1 << 19
#: Bytes of text whose words are searched together.
BATCH = 1 << 22

RUNS = "array<struct<start: long, length: long, period: long>>"


@cache
def _roots(size: int, inverse: bool) -> list[np.ndarray]:
    """Powers of the root of unity for every level of a transform."""
    levels = []
    while size > 1:
        root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
        if inverse:
            root = pow(root, PRIME - 2, PRIME)
        powers = np.ones(1, np.uint64)
        while len(powers) < size // 2:
            powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)])
        levels.append(powers)
        size //= 2
    return levels


def transform(rows: np.ndarray) -> np.ndarray:
    """The transform of every row; results stand in bit-reversed order."""
    p = np.uint64(PRIME)
    count, size = rows.shape
    for powers in _roots(size, False):
        pairs = rows.reshape(count, -1, 2, len(powers))
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % p, (a + p - b) * powers % p], 2)
    return rows.reshape(count, size)


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`transform`."""
    p = np.uint64(PRIME)
    count, size = rows.shape
    for powers in reversed(_roots(size, True)):
        pairs = rows.reshape(count, -1, 2, len(powers))
        a, b = pairs[:, :, 0], pairs[:, :, 1] * powers % p
        rows = np.stack([(a + b) % p, (a + p - b) % p], 2)
    return rows.reshape(count, size) * np.uint64(pow(size, PRIME - 2, PRIME)) % p


def occurrences(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of ``size`` words at ``starts`` occur again less than
    ``2 * size`` words later: pairs of start and distance.  ``words`` must go on
    for ``3 * size`` words behind each start.  Sums are exact modulo ``PRIME``, so
    none is missed; a pair may be false if a sum is a multiple of it."""
    p = np.uint64(PRIME)
    found = []
    for i in range(0, len(starts), max(1, CHUNK // (4 * size))):
        at = starts[i : i + max(1, CHUNK // (4 * size))]
        window = np.zeros((len(at), 4 * size), np.uint64)
        window[:, : 3 * size] = words[at[:, None] + np.arange(3 * size)]
        block = np.zeros_like(window)
        block[:, 0] = window[:, 0]
        block[:, -size + 1 :] = window[:, size - 1 : 0 : -1]  # reversed, so the product correlates
        product = restore(transform(block) * transform(window) % p)[:, : 2 * size]
        squares = np.zeros((len(at), 3 * size + 1), np.uint64)
        np.cumsum(window[:, : 3 * size] ** 2 % p, axis=1, out=squares[:, 1:])
        each = (squares[:, size:] - squares[:, :-size])[:, : 2 * size] % p
        row, distance = np.nonzero((each[:, :1] + each) % p == 2 * product % p)
        found.append((at[row], distance))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, distance = (np.concatenate(x) for x in zip(*found))
    return start[distance > 0], distance[distance > 0]


class _Matcher:
    """Lengths of common stretches of a word sequence, by prefix hashes."""

    def __init__(self, words: np.ndarray):
        rng = np.random.default_rng(7)
        self.words, n = words, len(words)
        value = rng.integers(1, 1 << 63, int(words.max(initial=0)) + 1, np.uint64)[words]
        self.power = np.ones(n + 1, np.uint64)
        np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64), out=self.power[1:])
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(value * self.power[:-1], out=self.prefix[1:])

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        first = (self.prefix[a + length] - self.prefix[a]) * self.power[b - a]
        return first == self.prefix[b + length] - self.prefix[b]

    def stretch(self, at: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start and end of the longest stretch of period ``distance`` around
        ``at``; only as sure as the hashes."""
        right, left = np.zeros_like(at), np.zeros_like(at)
        step = 1 << max(len(self.words), 1).bit_length()
        while step:
            wide = right + step
            fits = at + distance + wide <= len(self.words)
            length = np.where(fits, wide, 0)
            right = np.where(fits & self._equal(at, at + distance, length), wide, right)
            wide = left + step
            fits = wide <= at
            length = np.where(fits, wide, 0)
            left = np.where(fits & self._equal(at - length, at + distance - length, length), wide, left)
            step >>= 1
        return at - left, at + distance + right

    def verified(self, at: int, distance: int, start: int, end: int) -> tuple[int, int]:
        """The exact stretch, from the words themselves."""
        w = self.words
        if not np.array_equal(w[start : end - distance], w[start + distance : end]):  # a hash collision
            same = w[:-distance] == w[distance:]
            broken = np.flatnonzero(~same)
            place = np.searchsorted(broken, at)
            start = int(broken[place - 1]) + 1 if place else 0
            end = (int(broken[place]) if place < len(broken) else len(same)) + distance
        return start, end


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of small whole numbers as rows ``start, length,
    period``, by start and period.  A word that occurs once parts texts that are
    searched together, as no run can hold it."""
    n = len(words)
    by = np.argsort(words, kind="stable")
    again = np.full(n, n, np.int64)  # how far on each word comes again
    same = words[by[1:]] == words[by[:-1]]
    again[by[:-1][same]] = (by[1:] - by[:-1])[same]
    padded = np.concatenate([words, np.full(3 * max(n, SMALLEST), words.max(initial=0) + 1, words.dtype)])
    matcher = None
    found: dict[tuple[int, int], int] = {}
    size = SMALLEST
    while n >= MIN_WORDS and size * MIN_TIMES <= max(n, MIN_WORDS):
        blocks = n // size
        starts = np.flatnonzero(again[: blocks * size].reshape(blocks, size).max(1) < 2 * size) * size
        if found and len(starts):
            known = np.array(sorted(found))
            reach = np.maximum.accumulate(known[:, 1])
            place = np.searchsorted(known[:, 0], starts, "right")
            covered = np.where(place > 0, reach[place - 1], 0)
            starts, covered = starts[covered < starts + 3 * size], covered[covered < starts + 3 * size]
        else:
            covered = np.zeros(len(starts), np.int64)
        at, distance = occurrences(padded, starts, size)
        # inside a known run of a shorter period, a block only meets that run's own repetitions
        new = at + distance + size > covered[np.searchsorted(starts, at)]
        if size > SMALLEST:
            new &= distance >= size
        at, distance = at[new], distance[new]
        if len(at):
            matcher = matcher or _Matcher(words)
            start, end = matcher.stretch(at, distance)
            long = end - start >= np.maximum(MIN_WORDS, MIN_TIMES * distance)
            seeds = np.column_stack([start, end, distance, at])[long]
            _, first = np.unique(seeds[:, :3], axis=0, return_index=True)
            for start, end, distance, at in seeds[first].tolist():
                start, end = matcher.verified(at, distance, start, end)
                if end - start >= max(MIN_WORDS, MIN_TIMES * distance):
                    found[start, end] = min(distance, found.get((start, end), distance))
        size *= 2
    return np.array(sorted((s, e - s, q) for (s, e), q in found.items()), np.int64).reshape(-1, 3)


def _numbered(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, texts parted by a number of their own,
    and where each text starts."""
    numbers: dict[bytes, int] = {}
    parts, bounds, total = [], [0], 0
    for text in texts:
        for piece in pieces(text):
            parts.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in piece.split()), np.int64))
            total += len(parts[-1])
        parts.append(np.array([-len(bounds)]))
        total += 1
        bounds.append(total)
    words = np.concatenate(parts)
    return np.where(words < 0, len(numbers) - 1 - words, words), np.array(bounds)


def _collapsed(text: bytes, drop: np.ndarray) -> bytes:
    """The words of a text that are not dropped, joined by one space."""
    kept, done = [], 0
    for piece in pieces(text):
        words = piece.split()
        gone = drop[done : done + len(words)]
        done += len(words)
        kept.append(b" ".join(compress(words, ~gone) if gone.any() else words))
    return b" ".join(k for k in kept if k)


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The runs of every row of ``docs``: ``key, n_words, runs, collapsed``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` in
    words, by start and then period.  ``collapsed`` is the text with one copy of
    each repeated passage: words that lie in a run behind its first period are
    dropped and the others joined by one space.  A null, empty or blank text has
    no words and no runs.  Repeated rows and null keys are rows like any other,
    and an empty table gives no rows."""
    rows = docs.select(F.col(key), byte_text(F.col(text)).alias("_bytes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
            while at < len(batch):
                done = sizes[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, done + BATCH, "right")))
                part = batch.slice(at, to - at)
                yield _searched(part)
                at = to

    kept = f"`{key}` {rows.schema[0].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string"
    return rows.mapInArrow(run, kept)


def _searched(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = part.column(1).to_pylist()
    words, bounds = _numbered(texts)
    runs = find_runs(words)
    owner = np.searchsorted(bounds, runs[:, 0], "right") - 1
    change = np.zeros(len(words) + 1, np.int64)  # +1 where a dropped stretch begins, -1 behind it
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    drop = np.cumsum(change)[:-1] > 0
    counts = np.diff(bounds) - 1
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    local = runs - np.column_stack([bounds[owner], np.zeros((len(runs), 2), np.int64)])
    items = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in local.T], ["start", "length", "period"])
    collapsed = [_collapsed(t, drop[b : b + n]).decode() for t, b, n in zip(texts, bounds.tolist(), counts.tolist())]
    return pa.RecordBatch.from_arrays(
        [part.column(0), pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items), pa.array(collapsed, pa.string())],
        [part.schema.names[0], "n_words", "runs", "collapsed"],
    )
