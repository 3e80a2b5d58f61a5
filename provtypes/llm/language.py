"""Language identification by cross-parsing.

A text is parsed into the fewest phrases that each occur somewhere in a
language's sample: from every starting point the longest match is taken.  The
better the sample predicts the text, the longer the matches, so the language
that needs the fewest phrases wins.  Longest matches are read off the suffix
automaton of the sample, whose paths spell exactly its substrings.

The samples are bounded (see ``SAMPLE_BYTES``), so they are sent to all workers,
and each worker process builds the automata once.  Texts are parsed in lanes of
fixed length that step through an automaton together as numpy arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from provtypes.llm.text import byte_text

#: Bytes of labelled text that the automata of all languages are built from.
SAMPLE_BYTES = 320_000
#: Bytes that one labelled document gives at most, from its middle.
EXCERPT = 600
#: Length of a lane; every lane starts a phrase of its own.
LANE = 256
#: Bytes parsed at once.
BLOCK = 1 << 22
UNKNOWN = "und"

_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def _classes() -> np.ndarray:
    """Class of each byte: letters without case, one class for white space and
    all other ASCII signs, and the upper half as it is (folded to fit)."""
    table = np.zeros(256, np.uint8)
    for i in range(26):
        table[65 + i] = table[97 + i] = i + 1
    table[0x80:0xC0] = 27 + np.arange(64) % 32  # continuation bytes; capitals fold onto small letters
    table[0xC0:] = 59 + np.arange(64) % 5
    return table


BYTE_CLASS = _classes()


def reduced(data: bytes) -> np.ndarray:
    """Byte classes of a text, with runs of signs and spaces shortened to one."""
    c = BYTE_CLASS[np.frombuffer(data, np.uint8)]
    keep = np.ones(len(c), bool)
    keep[1:] = (c[1:] != 0) | (c[:-1] != 0)
    return c[keep]


def suffix_automaton(text: np.ndarray) -> np.ndarray:
    """Transitions of the suffix automaton of a class sequence: a row for each
    state, -1 where no path goes on; state 0 is the start."""
    goes: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        cur = len(goes)
        goes.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in goes[p]:
            goes[p][c] = cur
            p = link[p]
        if p >= 0:
            q = goes[p][c]
            if length[q] == length[p] + 1:
                link[cur] = q
            else:
                copy = len(goes)
                goes.append(dict(goes[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and goes[p].get(c) == q:
                    goes[p][c] = copy
                    p = link[p]
                link[q] = link[cur] = copy
        last = cur
    width = int(text.max(initial=0)) + 1
    table = np.full((len(goes), width), -1, np.int32)
    for state, edges in enumerate(goes):
        for c, to in edges.items():
            table[state, c] = to
    return table


def parser(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The automaton as a machine that never stops, and the column of each class:
    classes that the sample lacks share one, which keeps the machine small. where a match ends the next
    phrase begins with the same character.  Those steps have their sign turned
    (``~state``), so phrases are counted by counting negative steps."""
    used = np.unique(text)
    column = np.full(256, len(used), np.uint8)
    column[used] = np.arange(len(used))
    table = suffix_automaton(column[text])
    table = np.hstack([table, np.full((len(table), len(used) + 1 - table.shape[1]), -1, np.int32)])
    alone = len(table)  # behind a character that the sample lacks: no match goes on
    first = np.where(table[0] < 0, alone, table[0])
    table = np.vstack([np.where(table < 0, ~first[None, :], table), ~first[None, :]])
    table[0] = first
    return table.astype(np.int32), column


@cache
def parsers(samples: tuple[bytes, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The machines of all samples, kept for the tasks of a worker process."""
    return [parser(np.frombuffer(s, np.uint8)) for s in samples]


def phrases(machine: tuple[np.ndarray, np.ndarray], lanes: np.ndarray) -> np.ndarray:
    """Number of phrases of every lane but its last.  ``lanes`` has a row for each position
    and a column for each lane; class 255 marks places behind the end."""
    table, column = machine
    flat, width, state = table.ravel(), table.shape[1], np.zeros(lanes.shape[1], np.int64)
    count = np.zeros(lanes.shape[1], np.int32)
    for row in lanes:
        there = row != 255
        live = int(there.sum()) if not there.all() else len(row)  # lanes are sorted by length
        step = flat[state[:live] * width + column[row[:live]]]
        ends = step < 0
        count[:live] += ends
        state[:live] = np.where(ends, ~step, step)
    return count


def phrase_counts(machines: list[tuple[np.ndarray, np.ndarray]], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text in each language, and the texts' reduced lengths."""
    parts = [reduced(t) for t in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    cuts = [p[i : i + LANE] for p in parts for i in range(0, len(p), LANE)]
    owner = np.repeat(np.arange(len(parts)), -(-sizes // LANE))
    length = np.fromiter(map(len, cuts), np.int64, len(cuts))
    order = np.argsort(-length, kind="stable")
    lanes = np.full((len(cuts), LANE), 255, np.uint8)
    for to, i in enumerate(order.tolist()):
        lanes[to, : length[i]] = cuts[i]
    lanes = np.ascontiguousarray(lanes.T)
    total = np.zeros((len(texts), len(machines)), np.int64)
    for n, machine in enumerate(machines):
        total[:, n] = np.bincount(owner[order], phrases(machine, lanes) + 1, len(texts))
    return total, sizes


def language_samples(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """``lang, sample``: reduced text of each language found in ``docs``.

    Each language's sample joins excerpts of documents chosen by a hash of the
    key, of the same total length for all languages; rows without text or
    language are skipped."""
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}  # a row for each language
    each = SAMPLE_BYTES // max(len(counts), 1)
    need = 4 * each // EXCERPT + 20
    rates = docs.sparkSession.createDataFrame([(k, min(1.0, need / n)) for k, n in counts.items()], "_lang string, _rate double")
    part = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / (1 << 20)
    middle = F.expr(f"substring(`{text}`, greatest(1, cast(length(`{text}`) / 2 - {EXCERPT // 2} as int)), {EXCERPT})")
    picked = (
        known.join(F.broadcast(rates), F.col(lang) == F.col("_lang")).where(part < F.col("_rate"))
        .select(F.col("_lang").alias("lang"), F.xxhash64(key).alias("place"), byte_text(middle).alias("data"))
    )

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "data"])
        return pd.DataFrame({"lang": [rows.lang.iloc[0]], "sample": [reduced(b" ".join(rows.data)[:each]).tobytes()]})

    return picked.groupBy("lang").applyInPandas(build, "lang string, sample binary")


def identify(docs: DataFrame, known: DataFrame, keep: list[str] | None = None, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The columns ``keep`` (``key`` by default) of every row of ``docs`` with
    ``lang_pred`` and ``score``, learnt from ``known``.

    ``lang_pred`` is the language of the fewest phrases, the first by name of
    equals, and ``und`` for a text that is null or has no letter, or if ``known``
    teaches no language.  ``score`` is the winner's share when every further
    phrase makes a language half as likely (0 for ``und``).  Repeated rows are each
    told their language."""
    learnt = sorted(language_samples(known, text.rpartition(".")[2], lang, key).collect())  # bounded by SAMPLE_BYTES
    names = [r["lang"] for r in learnt]
    samples = tuple(bytes(r["sample"]) for r in learnt)
    kept, (owner, _, inside) = len(keep or [key]), text.rpartition(".")
    rows = docs.select(*(docs[c] for c in keep or [key]), *([] if owner else [byte_text(F.col(text)).alias("_bytes")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machines = parsers(samples)
        for b in batches:
            best, score = [], []
            for texts in _blocks(pc.struct_field(b.column(owner), inside) if owner else b.column(b.num_columns - 1)):
                p, s = _decide(machines, names, texts)
                best += p
                score += s
            found = [pa.array(best, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays([*b.columns[:kept], *found], [*b.schema.names[:kept], "lang_pred", "score"])

    schema = StructType(rows.schema.fields[:kept]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema)


def _blocks(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts in lists of about BLOCK bytes."""
    texts, size = [], 0
    for t in column:
        text = t.as_py() or b""
        texts.append(text.encode() if isinstance(text, str) else text)
        size += len(texts[-1])
        if size > BLOCK:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def _has_letter(data: bytes) -> bool:
    """Whether a text has a letter of any script."""
    return _ASCII_LETTER.search(data) is not None or any(map(str.isalpha, data.decode()))


def _decide(machines: list[tuple[np.ndarray, np.ndarray]], names: list[str], texts: list[bytes]) -> tuple[list[str], list[float]]:
    if not machines:
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    counts, _ = phrase_counts(machines, texts)
    best = counts.argmin(1)
    share = 1 / np.exp2(np.maximum(counts.min(1, keepdims=True) - counts, -60)).sum(1)
    lettered = [_has_letter(t) for t in texts]
    return [names[i] if ok else UNKNOWN for i, ok in zip(best, lettered)], [float(s) if ok else 0.0 for s, ok in zip(share, lettered)]
