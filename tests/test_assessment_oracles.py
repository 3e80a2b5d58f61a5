"""Assessment reports against independent SQL statements of their results."""

from __future__ import annotations

import os

import pytest

from provtypes.plans import assessment_jobs as jobs
from provtypes.plans import assessment_jobs_sql as sql
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("best_classifier", sql.BEST_CLASSIFIER),
    ("p_np_comparison", sql.P_NP_COMPARISON),
    ("accuracy_matrix", sql.ACCURACY_MATRIX),
    ("results_transpose", sql.RESULTS_TRANSPOSE),
    ("assessment_report", sql.ASSESSMENT_REPORT),
    ("dataset_output_names", sql.DATASET_OUTPUT_NAMES),
]


@pytest.mark.parametrize("corpus", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_independent_sql(spark, corpus, name, statement):
    folder = os.path.join(data_dir(), corpus)
    assert_same(getattr(jobs, name)(spark, folder), folder, statement)
