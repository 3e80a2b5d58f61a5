"""Jobs over delivered PROV documents (table ``prov_docs``): ingest,
quarantine, document graphs, the training-matrix job and PROV-N export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provtypes.operators import dictionary, publish
from provtypes.operators import features as feat
from provtypes.operators.graph import GraphTables
from provtypes.operators.labels import latest_labels
from provtypes.operators.lineage import materialise, new_folder, temporary_tables
from provtypes.sources import provdocs
from provtypes.sources.tables import read_table


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prov_docs")


def ingest_prov_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the latest accepted delivery of every document."""
    return provdocs.ingest(_docs(spark, folder))[0]


def quarantine_bad_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Latest deliveries the ingest rejects, with the reason."""
    return provdocs.ingest(_docs(spark, folder))[1]


def write_ingest(spark: SparkSession, folder: str, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """The ingest batch job: records partitioned by dataset, plus quarantine."""
    records, quarantine = provdocs.ingest(_docs(spark, folder))
    out = {"records": f"{out_dir.rstrip('/')}/records", "quarantine": f"{out_dir.rstrip('/')}/quarantine"}
    records.write.mode(mode).partitionBy("dataset").parquet(out["records"])
    quarantine.write.mode(mode).parquet(out["quarantine"])
    return out


def document_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex table of every accepted document graph."""
    return provdocs.document_vertices(ingest_prov_documents(spark, folder))


def document_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edge table of every accepted document graph, with short relation codes."""
    return provdocs.document_edges(ingest_prov_documents(spark, folder))


def document_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records, documents and typed records per dataset and record kind."""
    return ingest_prov_documents(spark, folder).groupBy("dataset", "kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("graph_id").alias("documents"),
        F.count("prov_type").alias("typed"),
    )


def corpus_file_listing(spark: SparkSession, folder: str, ext: str = ".json") -> DataFrame:
    """Latest delivery of each file whose name ends with ``ext``."""
    return provdocs.file_listing(_docs(spark, folder), ext)


def document_graphs(records: DataFrame) -> GraphTables:
    """Graph tables of parsed documents; rows are unique by construction.

    The records are written once first: both the vertex and the edge table
    are read from them, and parsing is the costly part of the plan.
    """
    return provdocs.graph_tables(materialise(records, "records"))


def document_features(spark: SparkSession, folder: str) -> DataFrame:
    """NP and P features of levels 0..2 of the latest accepted documents."""
    records = ingest_prov_documents(spark, folder)
    return feat.features_by_variant(document_graphs(records), 2)


def feature_drift_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of the feature vocabulary per arrival day (UTC) of documents, to
    see when new structures appear.  Every accepted delivery counts, also one
    that a later delivery replaced, as a graph of its own."""
    features, deliveries = delivery_features(_docs(spark, folder))
    return feat.vocabulary_growth(features, deliveries.select("dataset", "graph_id", "day"))


def delivery_features(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """NP and P features of levels 0..2 of every accepted delivery, each a graph of
    its own named by its ``doc_row``, and the deliveries: dataset, graph_id,
    file_name, day (UTC)."""
    since_epoch = F.floor(F.unix_seconds("arrived_at") / 86400).cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), since_epoch).alias("day")
    parsed = provdocs.parse_documents(docs).withColumn("graph_id", F.col("doc_row").cast("string"))
    accepted = materialise(parsed.where(F.col("records").isNotNull()).select("dataset", "graph_id", "file_name", "records", day), "deliveries")
    return feat.features_by_variant(document_graphs(provdocs.records_of(accepted)), 2), accepted.drop("records")


def generate_training_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled level-2 feature maps of the latest accepted documents.

    One row per (dataset, graph_id, variant) of a labelled graph, with its
    current label and feature map; unlabelled graphs are left out.
    """
    fm = feat.feature_map(document_features(spark, folder))
    labels = latest_labels(read_table(spark, folder, "graph_labels")).select("dataset", "graph_id", "label")
    return fm.join(labels, ["dataset", "graph_id"], "inner").select(
        "dataset", "graph_id", "variant", "label", "features"
    )


def write_stable_vectors(spark: SparkSession, docs: DataFrame, labels: DataFrame, out_dir: str) -> str:
    """Training vectors of the latest accepted documents with lasting feature
    numbers (see :mod:`provtypes.operators.dictionary`).

    ``docs`` and ``labels`` are all deliveries and manifest rows so far.  A numbering
    that an earlier run published in ``out_dir`` is extended.  The returned folder
    holds ``dictionary`` and ``vectors``, published together."""
    before = publish.published(spark, out_dir)
    run = publish.new_run(spark, out_dir, replace=True)
    with temporary_tables(spark):
        features, deliveries = delivery_features(docs)
        features = materialise(features, "delivery-features")
        known = spark.read.parquet(f"{before}/dictionary") if before else None
        seen = features.join(deliveries, ["dataset", "graph_id"]).select("dataset", "variant", "feature", "day")
        dictionary.extended(seen, known).write.parquet(f"{run}/dictionary")
        latest = provdocs.latest_deliveries(docs.select("dataset", "file_name", "doc_row", "arrived_at")).select(
            "dataset", F.col("doc_row").cast("string").alias("delivery"), provdocs.graph_name(F.col("file_name")).alias("graph_id")
        )
        current = features.withColumnRenamed("graph_id", "delivery").join(latest, ["dataset", "delivery"])
        labelled = current.join(latest_labels(labels).select("dataset", "graph_id", "label"), ["dataset", "graph_id"])
        keys = ["dataset", "graph_id", "variant", "label"]
        dictionary.vectors(labelled, spark.read.parquet(f"{run}/dictionary"), keys).write.parquet(f"{run}/vectors")
    publish.publish(spark, out_dir, run, replace=True)
    return run


def stable_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Training vectors with numbered columns that never move: dataset, graph_id,
    variant, label, numbers, counts."""
    docs = _docs(spark, folder)
    out = new_folder(docs, "vectors")
    return spark.read.parquet(f"{write_stable_vectors(spark, docs, read_table(spark, folder, 'graph_labels'), out)}/vectors")
