"""Token-id output: texts encoded with a public tokenizer into binary files.

Documents are sorted by key into ranges; each range writes its ids to files of
bounded size, in which the ids are packed with :mod:`simple8b`.  A file holds::

    8 bytes   b"TOKS8B\\x00\\x01"
    4 x int64 documents, ids, words, exceptions
    int64     key of each document
    int64     ids of each document
    int64     first word of each block of 4,096 ids, and the number of words
    uint64    words
    uint64    exceptions

all little-endian.  Files are named ``ids-<range>-<number>-<ids>.tok``: the names
sort like the keys, and the number of ids before a file is known from the names.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provtypes.llm.simple8b import decode, encode
from provtypes.llm.text import byte_text, pieces

MAGIC = b"TOKS8B\x00\x01"
#: Ids after which a file is closed (a longer document still stays whole).
FILE_IDS = 2_000_000
#: Bytes of text encoded at once.
BATCH_BYTES = 4 << 20
#: Words whose ids a worker remembers.
CACHE_WORDS = 800_000


def small(word: str) -> str:
    """``word`` in small letters, each on its own (no final sigma)."""
    return word.lower() if word.isascii() else "".join(map(str.lower, word))


class Numbers(dict):
    """Numbers words in the order in which they are first looked up, and lists
    the ones that are ``new``."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    Only for tokenizers that drop white space and treat the words between it
    apart: then the ids of a text are the ids of its words in a row."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # for small letters between spaces: the same model without the steps
        # that would leave them as they are
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a run of letters or signs
        self.closes[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.numbers = Numbers()
        self.uses = np.zeros(0, np.int64)
        self.cores: dict[str, bytes] = {"": b""}  # ids as 32-bit numbers
        self.starts = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _forget_rare(self) -> None:
        """Forgets at least half of the words, the least used ones."""
        half = len(self.uses) // 2
        kept = np.flatnonzero(self.uses > np.partition(self.uses, half)[half])
        words = list(self.numbers)
        self.numbers = Numbers()
        self.numbers.update(zip(map(words.__getitem__, kept.tolist()), range(len(kept))))
        self.uses = self.uses[kept] // 2  # so that words of the past don't stay for ever
        self.ids, size = self._ids_of(kept)
        self.starts = np.concatenate(([0], np.cumsum(size)))
        self.cores = {"": b""}

    def _ids_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words numbered ``at`` in a row, and how many each has."""
        first = self.starts[at]
        size = self.starts[at + 1] - first
        return self.ids[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())], size

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn_cores(self, cores: list[str]) -> None:
        """Ids of words made of small letters only, many to a call: each of them
        ends with the next id that closes a run."""
        for i in range(0, len(cores), 256):
            part = cores[i : i + 256]
            ids = np.array(self.letters.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, np.uint32)
            ends = ((np.flatnonzero(self.closes[ids]) + 1) * 4).tolist()
            line = ids.tobytes()
            split = [line[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(part) else self._whole(part)
            self.cores.update(zip(part, split))

    def _learn(self, words: list[bytes]) -> None:
        # letters alone are one run, and so are the signs behind them
        # (two flat lists: millions of pairs would keep the garbage collector busy)
        cores, tails = [], []
        for word in map(bytes.decode, words):
            core = word.rstrip(".,")
            if core.isalpha():
                cores.append(small(core))
                tails.append(word[len(core) :])
            else:
                cores.append("")
                tails.append(word)
        known = self.cores
        new = set(cores).difference(known)
        plain = [c for c in new if c.isalpha() and is_normalized("NFC", c)]
        self._learn_cores(plain)
        odd = list(new.difference(plain) | set(tails).difference(known))
        known.update(zip(odd, self._whole(odd)))
        found = [known[c] + known[t] for c, t in zip(cores, tails)]
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(found), np.uint32)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(list(map(len, found))) // 4))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text given as UTF-8 bytes; new words of all texts are
        looked up together."""
        if len(texts) == 1 and len(parts := list(pieces(texts[0], BATCH_BYTES))) > 1:
            return [np.concatenate([self.encode([p])[0] for p in parts])]
        lists = [t.split() for t in texts]
        words = list(chain.from_iterable(lists))
        if len(self.numbers) > CACHE_WORDS:
            self._forget_rare()
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new:
            self._learn(self.numbers.new)
            self.numbers.new = []
            self.uses = np.concatenate((self.uses, np.zeros(len(self.numbers) - len(self.uses), np.int64)))
        self.uses += np.bincount(at, minlength=len(self.uses))
        ids, size = self._ids_of(at)
        ends = np.concatenate(([0], np.cumsum(size)))[np.cumsum([len(x) for x in lists])]
        return np.split(ids, ends[:-1])


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, which share its memory of
    words."""
    return WordEncoder(path)


def file_bytes(keys: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """One token file."""
    words, blocks, exceptions = encode(ids.astype(np.uint64))
    head = np.array([len(keys), len(ids), len(words), len(exceptions)], "<i8")
    parts = [head, np.array(keys, "<i8"), np.array(lengths, "<i8"), blocks.astype("<i8"), words.astype("<u8"), exceptions.astype("<u8")]
    return MAGIC + b"".join(p.tobytes() for p in parts)


def read_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, lengths and ids of a token file."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    n_docs, n_ids, n_words, n_exceptions = np.frombuffer(data, "<i8", 4, 8).tolist()
    numbers = np.frombuffer(data, "<i8", offset=40)
    words = numbers[len(numbers) - n_words - n_exceptions :].view("<u8")
    ids = decode(words[:n_words], words[n_words:]).astype(np.uint32)
    assert len(ids) == n_ids
    return numbers[:n_docs], numbers[n_docs : 2 * n_docs], ids


def _together(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[bytes]]]:
    """Keys and texts of a batch in groups of at most BATCH_BYTES; a longer text
    is a group of its own."""
    keys, texts, size = [], [], 0
    for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
        text = t.as_py()
        if texts and size + len(text) > BATCH_BYTES:
            yield keys, texts
            keys, texts, size = [], [], 0
        keys.append(k)
        texts.append(text)
        size += len(text)
    if texts:
        yield keys, texts


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes the ids of all texts in ascending ``key`` order, each document
    closed by ``end_id``, to token files in the new folder ``folder``, which
    every executor can reach.  Returns ``file, documents, ids`` of each file.

    ``key`` is a whole number; a null key is written as the smallest one.  A
    null or empty text has the end id only, repeated rows are all written, an
    empty table writes no file.  A task that is repeated writes its files again
    under the same names, each moved into place when it is complete."""
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        encoder, part, number = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0

        def close() -> pa.RecordBatch:
            name = f"ids-{part:07d}-{number:05d}-{size}.tok"
            own = f"{base}/.{uuid.uuid4().hex}"
            with store.open_output_stream(own) as out:
                out.write(file_bytes(keys, [len(x) for x in ids], np.concatenate(ids)))
            store.move(own, f"{base}/{name}")
            return pa.RecordBatch.from_pylist([{"file": name, "documents": len(keys), "ids": size}])

        for b in batches:
            for own, texts in _together(b):
                for k, x in zip(own, encoder.encode(texts)):
                    keys.append(k)
                    ids.append(np.append(x, np.uint32(end_id)))
                    size += len(ids[-1])
                    if size >= FILE_IDS:
                        yield close()
                        keys, ids, size, number = [], [], 0, number + 1
        if keys:
            yield close()

    lowest = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(F.coalesce(F.col(key).cast("long"), lowest).alias("key"), byte_text(F.col(text)).alias("text"))
    return rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, "file string, documents long, ids long")


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``key, start, n_tokens, ids_crc32, ids`` of every document in the token
    files of ``folder``: the ids of all documents before it, its own number of
    ids, and their checksum as little-endian 32-bit numbers.  Without
    ``with_ids`` the ids are decoded and summed up, but not returned."""
    columns = ["key", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, data in zip(b.column(0).to_pylist(), b.column(1)):
                keys, lengths, ids = read_file(data.as_py())
                ends = np.cumsum(lengths)
                for i in range(0, len(keys), 1000):
                    a, z = ends[i] - lengths[i], ends[min(i + 1000, len(keys)) - 1]
                    own = np.split(ids[a:z].astype("<u4"), ends[i : i + 1000][:-1] - a)
                    listed = [pa.ListArray.from_arrays(np.append(0, ends[i : i + 1000] - a).astype(np.int32), ids[a:z].astype(np.int64))] if with_ids else []
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name] * len(own)), pa.array(keys[i : i + 1000]), pa.array((ends - lengths)[i : i + 1000]), pa.array(lengths[i : i + 1000]),
                        pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64()),
                        *listed,
                    ], ["file", "key", "at", "n_tokens", "ids_crc32"] + ["ids"] * with_ids)

    name = F.element_at(F.split("path", "/"), -1)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "ids-*.tok").load(folder)
    rows = files.select(name.alias("file"), "content").mapInArrow(
        run, "file string, key long, at long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    )
    # one row for each file, from the names alone
    before = F.sum(F.regexp_extract("file", r"-(\d+)\.tok$", 1).cast("long")).over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select(name.alias("file")).select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(starts, "file").withColumn("start", F.col("before") + F.col("at")).select(*columns)
