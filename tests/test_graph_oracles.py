"""Graph-table jobs against independent SQL statements of their results,
on the small corpus and on the corpus with nulls, copies and repeated keys."""

from __future__ import annotations

import os

import pytest

from provtypes.plans import graph_jobs as jobs
from provtypes.plans import graph_jobs_sql as sql
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("vertex_type_lookup", sql.VERTEX_TYPE_LOOKUP),
    ("clean_graph_tables", sql.CLEAN_GRAPH_TABLES),
    ("dangling_edge_check", sql.DANGLING_EDGE_CHECK),
    ("edge_type_last", sql.EDGE_TYPE_LAST),
    ("zero_types_np", sql.ZERO_TYPES_NP),
    ("zero_types_p", sql.ZERO_TYPES_P),
    ("one_types_np", sql.ONE_TYPES_NP),
    ("one_types_p", sql.ONE_TYPES_P),
    ("one_types_distinct", sql.ONE_TYPES_DISTINCT),
    ("edge_pairs", sql.EDGE_PAIRS),
    ("sink_walks_k2", sql.SINK_WALKS_K2),
    ("sink_walks_k3", sql.SINK_WALKS_K3),
    ("two_types_np", sql.TWO_TYPES_NP),
    ("two_types_p", sql.TWO_TYPES_P),
    ("graph_features_np", sql.GRAPH_FEATURES_NP),
    ("graph_features_p", sql.GRAPH_FEATURES_P),
    ("graph_features_canonical", sql.GRAPH_FEATURES_CANONICAL),
    ("motif_formatter", sql.MOTIF_FORMATTER),
    ("feature_vocab", sql.FEATURE_VOCAB),
    ("feature_level_summary", sql.FEATURE_LEVEL_SUMMARY),
    ("feature_map", sql.FEATURE_MAP),
    ("labelled_feature_matrix", sql.LABELLED_FEATURE_MATRIX),
    ("feature_label_counts", sql.FEATURE_LABEL_COUNTS),
    ("level_accuracy_ceiling", sql.LEVEL_ACCURACY_CEILING),
    ("label_coverage_check", sql.LABEL_COVERAGE_CHECK),
    ("label_manifest_latest", sql.LABEL_MANIFEST_LATEST),
    ("filename_normalise", sql.FILENAME_NORMALISE),
    ("root_sink_check", sql.ROOT_SINK_CHECK),
    ("duplicate_vertex_report", sql.DUPLICATE_VERTEX_REPORT),
    ("corpus_summary", sql.CORPUS_SUMMARY),
    ("walk_fanout_report", sql.WALK_FANOUT_REPORT),
]


@pytest.mark.parametrize("corpus", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_independent_sql(spark, corpus, name, statement):
    folder = os.path.join(data_dir(), corpus)
    assert_same(getattr(jobs, name)(spark, folder), folder, statement)
