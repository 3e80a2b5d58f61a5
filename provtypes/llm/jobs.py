"""Corpus jobs: each applies one operator to whole tables of a corpus folder.

Every function takes a Spark session and the folder that holds ``documents``
(``doc_id, text, lang, source``), ``labels`` (``doc_id, quality``) and
``benchmark`` (``item_id, text``) as Parquet tables, and returns one row for
each document unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provtypes.llm import decontaminate, language, mixing, neighbours, pii, quality, repair, runs, search, sharding, simhash, tokens
from provtypes.llm.text import word_count
from provtypes.operators.lineage import materialise, new_folder
from provtypes.sources.tables import read_table


def held_out(key: Column) -> Column:
    """The quarter of documents that no model learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


# ------------------------------------------------------------------ sharding


def sharding_columns() -> dict[str, Column]:
    """The key, weight and text hash of a document, and the metadata dimensions
    of the shards: the size on a logarithmic scale and the language."""
    length = F.coalesce(F.octet_length("text"), F.lit(0))
    return {
        "doc_id": F.col("doc_id"),
        "size": (length + 1).cast("long"),
        "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary")),
        "scale": F.log2(length + 1.0),
        "language": sharding.name_coordinate(F.col("lang")),
    }


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document's shard, in a K-d tree of near equal bytes, and its slot:
    ``doc_id, size`` (bytes and 1), ``text_crc32, law, shard, slot, grown_shard``.
    Copies of a text share a shard unless its size forbids it."""
    rows = materialise(read_table(spark, folder, "documents").select(*(c.alias(n) for n, c in sharding_columns().items())), "shard-rows")
    dims = [F.col("scale"), F.col("language")]
    tree = sharding.kd_tree(rows, dims, F.col("size"), F.col("text_crc32"), F.col("doc_id"), shards=shards)
    placed = sharding.with_slots(tree.assign(rows), "doc_id", rows.count() // shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


# ------------------------------------------------------------------- quality


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score from a Bradley-Terry model of the labels:
    ``doc_id, held_out, score, predicted``."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = quality.quality_scores(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


# ------------------------------------------------------------- personal data


def _span_text(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a hash of
    their spans, all spans as ``kind:start:end``, and their scores."""
    found = pii.personal_data(read_table(spark, folder, "documents"))
    base = found.withColumn("base", F.filter("spans", lambda s: s.kind != "iban"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return base.select(
        "doc_id", *(count(k) for k in ("email", "ip", "card", "phone")),
        F.sha2(_span_text("base").cast("binary"), 256).alias("base_sha256"), _span_text("spans").alias("spans"), F.col("spans.score").alias("scores"),
    )


# ----------------------------------------------------------- near duplicates


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component:
    ``doc_id, fingerprint, component_id``."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


# ------------------------------------------------------------------ language


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from the labelled documents that are
    not held out: ``doc_id, held_out, lang_pred, score``."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(docs, docs.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


# -------------------------------------------------------------------- search


def related_documents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten documents most related to each document whose id is divisible by
    100, by BM25 on all its words: ``query_id, rank, doc_id, score``."""
    docs = read_table(spark, folder, "documents")
    queries = docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search.search(docs, queries, k)


def nearest_vectors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` vectors of ``embeddings`` with the largest inner product with
    each one whose id is divisible by 20: ``query_id, rank, vec_id, score``."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k)


# ------------------------------------------------------------- repeated runs


def run_report(docs: DataFrame) -> DataFrame:
    """The repeated passages of each document: ``doc_id, n_runs``, the run with
    the most repetitions (``start, length, period, exponent_milli``, null without
    one), and hashes of all runs and of the text with one copy of each passage."""
    found = runs.repeated_runs(docs)
    more = lambda r, best: best.isNull() | (r.length * best.period > best.length * r.period)  # exact; the first of equals stays
    best = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda b, r: F.when(more(r, b), r).otherwise(b))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


# ------------------------------------------------------------- conversations


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for the rows of each conversation, which follow each other."""
    at, state = None, None
    table = lambda ids, found: pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(found)], ["conv_id", "sha256"])
    for batch in batches:
        kind, ids, found = batch.schema[0].type, [], []
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if state is None or conv != at:
                if state is not None:
                    ids.append(at)
                    found.append(state.hexdigest())
                at, state = conv, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
        if ids:
            yield table(ids, found)
    if state is not None:
        yield table([at], [state.hexdigest()])


def repair_report(turns: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of each conversation of ``turns``
    (``conv_id, turn, role, text``), with a hash of its repaired turns."""
    found = materialise(repair.audits(turns), "audits")
    rows = repair.repaired(turns, found)
    hashes = rows.mapInArrow(_hashes, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, sha256 string")
    return found.join(hashes, "conv_id", "left").select(*found.columns, F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))


# ------------------------------------------------------------- contamination


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages: ``doc_id, n_words,
    n_hit, n_items, items_sha256, contaminated``."""
    found = decontaminate.contamination(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


# -------------------------------------------------------------------- mixing


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with source weights 1, 2, 3 in turn takes each document:
    ``doc_id, size`` (words), ``source_size, target, taken`` (words)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = materialise(docs, "document-sizes")
    targets = mixing.source_targets(mixing.cycled_weights(mixing.source_sizes(sized)))
    mixed = mixing.systematic_copies(sized, materialise(targets, "source-targets"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


# -------------------------------------------------------------------- tokens


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the token ids of all documents to binary files in the checkpoint
    folder and reads them back: ``doc_id, start, n_tokens, ids_crc32``.
    ``tokenizer`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    docs = read_table(spark, folder, "documents")
    out = new_folder(docs, "tokens")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    materialise(tokens.write_tokens(docs, out, path, end_id), "token-files")
    return tokens.read_tokens(spark, out, with_ids=False).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")
