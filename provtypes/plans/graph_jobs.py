"""Feature and validation jobs over delivered graph tables.

Each function takes a Spark session and the folder holding the corpus
tables (``graph_vertices.parquet``, ``graph_edges.parquet``, and for the
labelled jobs ``graph_labels.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provtypes.operators import features as feat
from provtypes.operators import ktypes, validate, walks
from provtypes.operators.graph import GRAPH, GraphTables
from provtypes.operators.labels import file_names, latest_labels, normalise_file_name
from provtypes.sources.tables import read_table


def _graphs(spark: SparkSession, folder: str) -> GraphTables:
    return GraphTables.from_folder(spark, folder)


# ----------------------------------------------------------- cleaning, look-ups


def vertex_type_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex id resolved to one type and application type (largest v_seq)."""
    return _graphs(spark, folder).vertex_lookup()


def clean_graph_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct edge rows whose two ends are vertices of their graph."""
    return _graphs(spark, folder).clean_edges()


def dangling_edge_check(spark: SparkSession, folder: str) -> DataFrame:
    """Edges naming a vertex id that has no vertex row in their graph."""
    return _graphs(spark, folder).dangling_edges()


def edge_type_last(spark: SparkSession, folder: str) -> DataFrame:
    """One relation per source-target pair: the last edge in graph order."""
    return _graphs(spark, folder).last_relation()


# ------------------------------------------------------------------- k-types


def zero_types_np(spark: SparkSession, folder: str) -> DataFrame:
    """Level-0 counts per graph, PROV kinds only."""
    return ktypes.zero_types(_graphs(spark, folder), "NP")


def zero_types_p(spark: SparkSession, folder: str) -> DataFrame:
    """Level-0 counts per graph of (kind, application type) pairs."""
    return ktypes.zero_types(_graphs(spark, folder), "P")


def one_types_np(spark: SparkSession, folder: str) -> DataFrame:
    """Level-1 type of every vertex with outgoing edges, PROV kinds only."""
    return ktypes.one_types(_graphs(spark, folder), "NP")


def one_types_p(spark: SparkSession, folder: str) -> DataFrame:
    """Level-1 type of every vertex with outgoing edges, with application types."""
    return ktypes.one_types(_graphs(spark, folder), "P")


def one_types_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct level-1 keys of each graph, both variants."""
    return ktypes.one_types_distinct(_graphs(spark, folder))


def two_types_np(spark: SparkSession, folder: str) -> DataFrame:
    """Level-2 type of every start vertex of a sink-terminated two-edge walk."""
    return ktypes.k_types(_graphs(spark, folder), 2, "NP")


def two_types_p(spark: SparkSession, folder: str) -> DataFrame:
    """Level-2 types with application types of the walk end vertices."""
    return ktypes.k_types(_graphs(spark, folder), 2, "P")


def motif_formatter(spark: SparkSession, folder: str) -> DataFrame:
    """Compact motif text of the level-2 walk types of every start vertex."""
    return ktypes.motifs(_graphs(spark, folder))


# ------------------------------------------------------------------ features


def graph_features_np(spark: SparkSession, folder: str) -> DataFrame:
    """NP feature counts of levels 0..2 per graph."""
    return feat.graph_features(_graphs(spark, folder), "NP", 2)


def graph_features_p(spark: SparkSession, folder: str) -> DataFrame:
    """P feature counts of levels 0..2 per graph."""
    return feat.graph_features(_graphs(spark, folder), "P", 2)


def graph_features_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """NP feature counts with edge and walk order inside a vertex ignored."""
    return feat.graph_features(_graphs(spark, folder), "NP", 2, order="canonical")


def graph_features_to_level_4(spark: SparkSession, folder: str) -> DataFrame:
    """NP feature counts of levels 0..4 over all sink-terminated walks."""
    return feat.graph_features(_graphs(spark, folder), "NP", 4)


def graph_features_greedy_k3(spark: SparkSession, folder: str) -> DataFrame:
    """Level-3 NP feature counts from greedy single-continuation walks."""
    gt = _graphs(spark, folder)
    types = walks.greedy_walk_types(gt, 3)
    per_vertex = ktypes.render_walk_types(types, "NP")
    return (
        per_vertex.groupBy(*GRAPH, "feature")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(*GRAPH, F.lit(3).alias("level"), "feature", "n")
    )


def _both_variants(spark: SparkSession, folder: str) -> DataFrame:
    return feat.features_by_variant(_graphs(spark, folder), 2)


def feature_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary per dataset and variant with graph counts and totals."""
    return feat.vocabulary(_both_variants(spark, folder))


def feature_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary size, summed counts and graphs per dataset, variant, level."""
    return feat.level_summary(_both_variants(spark, folder))


def feature_map(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse feature vector per graph and variant (MAP form)."""
    return feat.feature_map(_both_variants(spark, folder))


def approx_vocab_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size per dataset, variant and level."""
    return feat.approx_vocab_size(_both_variants(spark, folder))


def approx_top_features(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty most frequent features per dataset and variant."""
    return feat.top_features(_both_variants(spark, folder), 20)


# -------------------------------------------------------------------- labels


def filename_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct manifest file name with its storage-layer form and graph id."""
    return file_names(read_table(spark, folder, "graph_labels"))


def label_manifest_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current label of every listed file, resolving copies and relabels."""
    return latest_labels(read_table(spark, folder, "graph_labels"))


def labelled_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled graph's feature map with its current label, per variant."""
    fm = feature_map(spark, folder)
    labels = latest_labels(read_table(spark, folder, "graph_labels")).select(
        "dataset", "graph_id", normalise_file_name(F.col("graph_file")).alias("graph_file"), "label"
    )
    return fm.join(labels, ["dataset", "graph_id"], "inner").select(
        "dataset", "graph_id", "variant", "graph_file", "label", "features"
    )


def feature_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feature occurrence per label, dataset and variant."""
    return feat.label_counts(labelled_feature_matrix(spark, folder))


def level_accuracy_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """The best accuracy that features up to level 0, 1 and 2 allow, per dataset
    and variant: tells which level is worth training on."""
    labels = latest_labels(read_table(spark, folder, "graph_labels")).select("dataset", "graph_id", "label")
    return feat.level_ceiling(_both_variants(spark, folder), labels)


# --------------------------------------------------------------------- walks


def edge_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge followed by an edge leaving its target."""
    return walks.edge_pairs(_graphs(spark, folder))


def sink_walks_k2(spark: SparkSession, folder: str) -> DataFrame:
    """Two-edge walks ending in a sink, with last-wins relations."""
    return walks.sink_walks(_graphs(spark, folder), 2)


def sink_walks_k3(spark: SparkSession, folder: str) -> DataFrame:
    """Three-edge walks ending in a sink (complete mode)."""
    return walks.sink_walks(_graphs(spark, folder), 3)


def greedy_walks_k3(spark: SparkSession, folder: str) -> DataFrame:
    """Three-edge walks of the greedy single-continuation mode."""
    return walks.greedy_walks(_graphs(spark, folder), 3)


def walk_mode_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Complete versus greedy sink-walk counts per dataset for k = 2, 3, 4."""
    return walks.mode_comparison(_graphs(spark, folder), (2, 3, 4))


def walk_fanout_report(spark: SparkSession, folder: str, limit: int = 10000) -> DataFrame:
    """Start vertices with more than ``limit`` sink-terminated two-edge walks."""
    return walks.fanout_report(_graphs(spark, folder), limit)


def max_walk_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Length of the longest sink-terminated walk of every graph."""
    return walks.max_walk_depth(_graphs(spark, folder))


# ---------------------------------------------------------------- validation


def root_sink_check(spark: SparkSession, folder: str) -> DataFrame:
    """Graphs whose root entity is missing or has outgoing edges."""
    return validate.root_sink_check(_graphs(spark, folder))


def duplicate_vertex_report(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex ids carried by more than one distinct row of a graph."""
    return validate.duplicate_vertices(_graphs(spark, folder))


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Graphs, vertices, edges and counts per kind and relation, per dataset."""
    return validate.corpus_summary(_graphs(spark, folder))


def label_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Graphs without a label and labels naming no graph."""
    gt = _graphs(spark, folder)
    return validate.label_coverage(gt, latest_labels(read_table(spark, folder, "graph_labels")))
