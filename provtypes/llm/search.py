"""Exact top-k search by BM25 over an inverted index, with block-max WAND.

The index is built in shards of bounded size straight from the scan, one row of
a table for each shard; no document is moved.  Document frequencies and the
mean length are summed over all shards, so every shard scores alike and the
merge of the shards' best is exact.

Within a shard a query walks its posting lists document by document.  Postings
lie in blocks that know their largest contribution.  A document is looked at
only if the lists that may hold it can together beat the worst of the current
best k; if the blocks it would lie in cannot, all of them are skipped at once.

The bounds of hundreds of words together beat nearly every document's score, so
a query of many words, such as a whole document, skips nothing that way.  Such
queries are scored in blocks against all documents of the shard: common words by
one product of matrices, rare words by their posting lists.  Only documents that
may be among a query's best by these sums are scored again in full precision.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provtypes.llm.text import byte_text, pieces
from provtypes.operators.lineage import materialise

K1, B = 1.2, 0.75
#: Text bytes of a shard, postings of a block.
SHARD_BYTES = 12 << 20
POSTINGS = 64
#: Queries broadcast at a time, and words in them.
QUERY_BLOCK, QUERY_WORDS = 50_000, 2_000_000
#: Queries of more words are scored in blocks.
MANY_WORDS = 24
#: Words in more than this share of a shard's documents are common.
COMMON = 0.04
#: Cells of a block's scores and of the matrix of common words, and postings added at a time.
CELLS, MATRIX_CELLS, ADDED = 1 << 20, 1 << 24, 1 << 21
#: More than the relative error of a block's sums.
INEXACT = 1e-3

#: Letters and digits stay, A-Z become small, other ASCII signs part words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

_INDEX = "shard string, keys array<long>, lengths array<int>, terms array<string>, df array<int>, docs binary, tf binary"


def word_counts(data: bytes) -> Counter[bytes]:
    """How often each word occurs in a text given as UTF-8 bytes."""
    found: Counter[bytes] = Counter()
    for piece in pieces(data):
        found.update(piece.translate(_WORDS).split())
    return found


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index of all rows, a row for each shard: keys and lengths
    of its documents, its words in order with their document frequencies, and
    the postings of all words in a row."""

    def shard(keys: list[int], counts: list[Counter[bytes]]) -> pa.RecordBatch:
        number: defaultdict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        size = np.fromiter(map(len, counts), np.int64, len(counts))
        term = np.fromiter((number[w] for c in counts for w in c), np.int64, int(size.sum()))
        tf = np.fromiter((n for c in counts for n in c.values()), np.int32, len(term))
        terms = sorted(number)
        rank = np.empty(len(terms), np.int64)
        rank[[number[t] for t in terms]] = np.arange(len(terms))
        term = rank[term]
        order = np.argsort(term, kind="stable")
        doc = np.repeat(np.arange(len(counts), dtype=np.int32), size)
        return pa.RecordBatch.from_arrays([
            pa.array([f"{keys[0]}"]), pa.array([keys], pa.list_(pa.int64())),
            pa.array([[sum(c.values()) for c in counts]], pa.list_(pa.int32())),
            pa.array([[t.decode(errors="replace") for t in terms]], pa.list_(pa.string())),
            pa.array([np.bincount(term, minlength=len(terms)).astype(np.int32)], pa.list_(pa.int32())),
            pa.array([doc[order].tobytes()], pa.binary()), pa.array([tf[order].tobytes()], pa.binary()),
        ], ["shard", "keys", "lengths", "terms", "df", "docs", "tf"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, size = [], [], 0
        for b in batches:
            for k, t in zip(b.column(0).to_pylist(), b.column(1)):
                data = t.as_py()
                keys.append(k)
                counts.append(word_counts(data))
                size += len(data)
                if size >= SHARD_BYTES:
                    yield shard(keys, counts)
                    keys, counts, size = [], [], 0
        if keys:
            yield shard(keys, counts)

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), byte_text(F.col(text)).alias("text"))
    return rows.mapInArrow(run, _INDEX)


class Queries(NamedTuple):
    """Queries in few arrays: query ``i`` has the words ``words[at[j]]`` with the
    weights ``weights[j]`` for ``j`` from ``ends[i - 1]`` to ``ends[i]``."""

    keys: list[int]
    ends: list[int]
    at: np.ndarray
    weights: np.ndarray
    words: list[str]

    @classmethod
    def collect(cls, terms: DataFrame) -> Queries:
        """The rows of :func:`query_terms`."""
        rows = terms.select("key", "terms.term", "terms.weight").toArrow()
        word, weight = rows["term"].combine_chunks(), rows["weight"].combine_chunks()
        coded = word.flatten().dictionary_encode()
        ends = np.cumsum(pc.list_value_length(word).to_numpy(zero_copy_only=False)).tolist()
        return cls(rows["key"].to_pylist(), ends, coded.indices.to_numpy(), weight.flatten().to_numpy(), coded.dictionary.to_pylist())


class ShardSearch:
    """One shard, ready to be searched with given global statistics."""

    def __init__(self, row: dict, mean_length: float):
        self.keys = row["keys"]
        df = np.array(row["df"], np.int64)
        self.number = dict(zip(row["terms"], range(len(df))))
        self.ends = np.append(0, np.cumsum(df)).tolist()
        self.docs = np.frombuffer(row["docs"], np.int32)
        tf = np.frombuffer(row["tf"], np.int32).astype(np.float64)
        norm = K1 * (1 - B + B * np.array(row["lengths"], np.float64) / max(mean_length, 1e-9))
        self.gain = tf * (K1 + 1) / (tf + norm[self.docs])

    def search(self, queries: Queries, k: int, floors: np.ndarray) -> Iterator[tuple[int, list[tuple[float, int]]]]:
        """The number of each query and its k best ``(score, key)``; of equal scores
        the smaller key.  Documents below the query's floor may be left out."""
        number = np.fromiter((self.number.get(w, -1) for w in queries.words), np.int64, len(queries.words))
        many = []
        for n, (start, end) in enumerate(zip([0, *queries.ends], queries.ends)):
            if end - start > MANY_WORDS:
                many.append((n, slice(start, end)))
                continue
            own = number[queries.at[start:end]]
            there = own >= 0
            lists = [slice(self.ends[t], self.ends[t + 1]) for t in own[there].tolist()]
            if lists:
                yield n, self._best_by_bounds(lists, queries.weights[start:end][there], k, floors[n])
        if many:
            yield from BlockSearch(self).search(queries, many, number, k, floors)

    def _best_by_bounds(self, own: list[slice], weights: np.ndarray, k: int, least: float) -> list[tuple[float, int]]:
        lists = [PostingList(self.docs[s].tolist(), self.gain[s] * w) for s, w in zip(own, weights)]
        top: list[tuple[float, int]] = []
        while lists:
            lists.sort(key=lambda p: p.doc)
            floor, bound, pivot = max(least, top[0][0] if len(top) == k else 0.0), 0.0, -1
            for i, p in enumerate(lists):
                bound += p.most
                if bound >= floor:
                    pivot = i
                    break
            if pivot < 0:
                break
            doc = lists[pivot].doc
            while pivot + 1 < len(lists) and lists[pivot + 1].doc == doc:
                pivot += 1
            ahead = lists[: pivot + 1]
            if sum(p.block_most(doc) for p in ahead) * (1 + 1e-12) < floor:
                # no document can enter before one of the blocks ends
                past = min(p.block_end(doc) for p in ahead) + 1
                if pivot + 1 < len(lists):
                    past = min(past, lists[pivot + 1].doc)
                doc = max(past, doc + 1)
            elif lists[0].doc == doc:
                entry = (sum(sorted(p.gains[p.at] for p in ahead)), -self.keys[doc])
                if len(top) < k:
                    heapq.heappush(top, entry)
                elif entry > top[0]:
                    heapq.heapreplace(top, entry)
                doc += 1
            for p in ahead:
                p.skip_to(doc)
            lists = [p for p in lists if p.doc is not None]
        return [(s, -key) for s, key in sorted(top, reverse=True)]


class BlockSearch:
    """A shard that is searched with many queries of many words at a time."""

    def __init__(self, shard: ShardSearch):
        self.keys, self.docs, self.gain = shard.keys, shard.docs, shard.gain
        self.first = np.array(shard.ends[:-1], np.int64)
        self.df = np.diff(shard.ends)
        n = len(self.keys)
        common = np.flatnonzero(self.df > COMMON * n)
        common = common[np.argsort(-self.df[common], kind="stable")][: MATRIX_CELLS // n]
        self.row = np.full(len(self.df), -1)
        self.row[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), n), np.float32)
        for row, t in zip(self.matrix, common.tolist()):
            own = slice(shard.ends[t], shard.ends[t + 1])
            row[self.docs[own]] = self.gain[own]
        # the words of each document, in order
        order = np.argsort(self.docs, kind="stable")
        self.terms, self.gains = np.repeat(np.arange(len(self.df), dtype=np.int32), self.df)[order], self.gain[order]
        self.starts = np.append(0, np.cumsum(np.bincount(self.docs, minlength=n))).tolist()
        self.weight = np.zeros(len(self.df))

    def search(self, queries: Queries, many: list[tuple[int, slice]], number: np.ndarray, k: int, floors: np.ndarray) -> Iterator[tuple[int, list[tuple[float, int]]]]:
        """:meth:`ShardSearch.search` for the queries ``many``, given by their number
        and the place of their words."""
        n = len(self.keys)
        added = np.where((number >= 0) & (self.row[number] < 0), self.df[number], 0)
        block: list[tuple[int, slice]] = []
        size = 0
        for query in many:
            own = int(added[queries.at[query[1]]].sum())
            if block and ((len(block) + 1) * n > CELLS or size + own > ADDED):
                yield from self._search(queries, block, number, k, floors)
                block, size = [], 0
            block.append(query)
            size += own
        yield from self._search(queries, block, number, k, floors)

    def _search(self, queries: Queries, block: list[tuple[int, slice]], number: np.ndarray, k: int, floors: np.ndarray) -> Iterator[tuple[int, list[tuple[float, int]]]]:
        n = len(self.keys)
        term = number[np.concatenate([queries.at[s] for _, s in block])]
        weight = np.concatenate([queries.weights[s] for _, s in block])
        query = np.repeat(np.arange(len(block)), [s.stop - s.start for _, s in block])
        there = term >= 0
        term, weight, query = term[there], weight[there], query[there]
        row = self.row[term]
        common, rare = row >= 0, row < 0
        weights = np.zeros((len(block), len(self.matrix)), np.float32)
        weights[query[common], row[common]] = weight[common]
        count = self.df[term[rare]]
        at = np.repeat(self.first[term[rare]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        cell = np.repeat(query[rare] * n, count) + self.docs[at]
        score = np.bincount(cell, self.gain[at] * np.repeat(weight[rare], count), len(block) * n).reshape(-1, n)
        score += weights @ self.matrix
        least = floors[[q for q, _ in block]]
        if k < n:
            least = np.maximum(least, np.partition(score, n - k, axis=1)[:, n - k])
        ends = np.searchsorted(query, np.arange(len(block) + 1)).tolist()
        for i, (q, _) in enumerate(block):
            near = np.flatnonzero((score[i] >= least[i] * (1 - INEXACT)) & (score[i] > 0))
            if len(near):
                own = slice(ends[i], ends[i + 1])
                exact = self._exact(near, term[own], weight[own])
                yield q, [(s, -key) for s, key in heapq.nlargest(k, ((s, -self.keys[d]) for s, d in zip(exact, near.tolist())))]

    def _exact(self, near: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[float]:
        # gains are added in the order of the words in both ways, so copies score alike
        if len(near) > 100:
            order = np.argsort(term)
            lists = [slice(f, f + c) for f, c in zip(self.first[term[order]].tolist(), self.df[term[order]].tolist())]
            gains = np.concatenate([self.gain[s] for s in lists]) * np.repeat(weight[order], self.df[term[order]])
            return np.bincount(np.concatenate([self.docs[s] for s in lists]), gains, len(self.keys))[near].tolist()
        self.weight[term] = weight
        lists = [slice(self.starts[d], self.starts[d + 1]) for d in near.tolist()]
        gains = np.concatenate([self.gains[s] for s in lists]) * self.weight[np.concatenate([self.terms[s] for s in lists])]
        self.weight[term] = 0
        return np.bincount(np.repeat(np.arange(len(near)), [s.stop - s.start for s in lists]), gains).tolist()


class PostingList:
    """A cursor over the postings of one word, with the maxima of its blocks."""

    def __init__(self, docs: list[int], gains: np.ndarray):
        self.docs, self.gains, self.at, self.doc = docs, gains.tolist(), 0, docs[0]
        starts = np.arange(0, len(docs), POSTINGS)
        self.block_gain = np.maximum.reduceat(gains, starts).tolist()
        self.last = [docs[min(i + POSTINGS, len(docs)) - 1] for i in starts.tolist()]
        self.most = max(self.block_gain) * (1 + 1e-12)

    def _block(self, doc: int) -> int:
        return bisect_left(self.last, doc, self.at // POSTINGS)

    def block_most(self, doc: int) -> float:
        b = self._block(doc)
        return self.block_gain[b] if b < len(self.last) else 0.0

    def block_end(self, doc: int) -> int:
        b = self._block(doc)
        return self.last[b] if b < len(self.last) else 1 << 60

    def skip_to(self, doc: int) -> None:
        self.at = bisect_left(self.docs, doc, self.at)
        self.doc = self.docs[self.at] if self.at < len(self.docs) else None


def query_terms(queries: DataFrame, index: DataFrame, n_docs: int, key: str = "query_id", text: str = "text") -> DataFrame:
    """``key, terms``: all words of each query with their weights (frequency in
    the query times inverse document frequency over all shards)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k, t in zip(b.column(0), b.column(1)):
                c = word_counts(t.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k.as_py()] * len(c), b.schema.field(0).type), pa.array([w.decode(errors="replace") for w in c], pa.string()), pa.array(list(c.values()), pa.int64())], ["key", "term", "n"]
                )

    own = queries.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), byte_text(F.col(text)).alias("text")).mapInArrow(run, "key long, term string, n long")
    sums = index.select(F.explode(F.arrays_zip("terms", "df")).alias("x")).groupBy(F.col("x.terms").alias("term")).agg(F.sum("x.df").alias("df"))
    idf = F.log(1 + (F.lit(n_docs) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighed = own.join(sums, "term").select("key", F.struct((F.col("n") * idf).alias("weight"), "term").alias("t"))
    return weighed.groupBy("key").agg(F.sort_array(F.collect_list("t"), asc=False).alias("terms"))


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", query_key: str = "query_id") -> DataFrame:
    """``query_key, rank, key, score``: for each query the ``k`` documents with
    the best BM25 score above 0, the smaller key first among equals.

    Rows of ``docs`` without a key cannot be named and are left out; null and
    empty texts match nothing; repeated rows are listed as often as they occur.
    Queries without a word that occurs in ``docs`` have no row."""
    spark = docs.sparkSession
    index = materialise(build_index(docs, key, text), "index")
    n_docs, n_words = index.select(F.size("keys").alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("w")).agg(F.sum("n"), F.sum("w")).first()
    terms = materialise(query_terms(queries, index, n_docs or 0, query_key, text), "queries")
    mean = (n_words or 0) / max(n_docs or 0, 1)
    n_queries, n_terms = terms.agg(F.count("*"), F.sum(F.size("terms"))).first()
    blocks = max(1, -(-n_queries // QUERY_BLOCK), -(-(n_terms or 0) // QUERY_WORDS))

    def searched(block: int) -> DataFrame:
        part = terms.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block) if blocks > 1 else terms
        shared = spark.sparkContext.broadcast(Queries.collect(part))  # about QUERY_BLOCK rows or QUERY_WORDS words

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = shared.value
            best: list[list[tuple[float, int]]] = [[] for _ in queries.keys]
            floors = np.zeros(len(best))
            for b in batches:
                for i in range(b.num_rows):
                    own = ShardSearch(b.slice(i, 1).to_pylist()[0], mean)
                    for n, hits in own.search(queries, k, floors):
                        best[n] = sorted(best[n] + hits, key=lambda hit: (-hit[0], hit[1]))[:k]
                        if len(best[n]) == k:
                            floors[n] = best[n][-1][0]
            for i in range(0, len(best), 4096):
                rows = [(q, key, score) for q, hits in zip(queries.keys[i : i + 4096], best[i : i + 4096]) for score, key in hits]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ([], [], []), (pa.int64(), pa.int64(), pa.float64()))], ["q", "key", "score"])

        return index.mapInArrow(run, "q long, key long, score double")

    found = searched(0)
    for block in range(1, blocks):
        found = found.unionByName(searched(block))
    rank = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("q").alias(query_key), "rank", F.col("key").alias(key), "score")
