"""From raw documents to training shards.

Five stages, each a function of the session, the documents that the stage
before it kept, and the corpus folder.  All but the last return documents with
their columns unchanged; every stage's result is written and read again, so a
stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provtypes.llm import decontaminate, language, mixing, sharding, simhash
from provtypes.llm.jobs import held_out, sharding_columns
from provtypes.llm.rows import carried, restored
from provtypes.llm.text import word_count
from provtypes.operators.lineage import materialise
from provtypes.sources.tables import read_table

#: Number of shards that the last stage deals the documents to.
SHARDS = 16


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without text in any language."""
    told = language.identify(carried(docs), docs.where(~held_out(F.col("doc_id"))), ["row"], text="row.text")
    return told.where(F.col("lang_pred") != language.UNKNOWN).select(restored(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat benchmark passages in a twentieth or more of
    their words."""
    marked = decontaminate.contamination(carried(docs, doc_id=F.col("doc_id"), text=F.col("text")), read_table(spark, folder, "benchmark"))
    return marked.where(~F.col("contaminated")).select(restored(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents as often as their source's target asks for."""
    return mixing.mixed(docs, word_count(F.col("text")))


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds ``shard``: shards of near equal bytes, each of similar documents."""
    columns = sharding_columns()
    narrow = materialise(docs.select(*(c.alias(n) for n, c in columns.items())), "shard-rows")
    tree = sharding.kd_tree(narrow, [F.col("scale"), F.col("language")], F.col("size"), F.col("text_crc32"), F.col("doc_id"), shards=SHARDS)
    return tree.assign(carried(docs, **columns)).select(restored(docs, "shard"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", free_of_benchmarks),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` of ``folder``; each stage's result is
    a table in the checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
