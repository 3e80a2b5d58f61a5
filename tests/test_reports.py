"""Reports and written outputs against independent SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from provtypes.operators import features
from provtypes.operators.graph import GraphTables
from provtypes.plans import assessment_jobs, assessment_jobs_sql, document_jobs, graph_jobs
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

FIRST_TEN = f"""
SELECT run_name, pos, name, round(value, 4) AS value_4
FROM (SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY pos) AS place FROM ({assessment_jobs_sql.P_NP_COMPARISON}))
WHERE place <= 10
"""

LISTING = """
SELECT dataset, file_name, arg_max(doc_row, (arrived_at, doc_row)), arg_max(format, (arrived_at, doc_row)), count(*)
FROM prov_docs WHERE file_name LIKE '%{ext}' GROUP BY dataset, file_name
"""


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_dir(), request.param)


def test_first_ten_entries(spark, folder):
    got = assessment_jobs.first10_rounded(spark, folder).select("run_name", "pos", "name", "value_4")
    assert_same(got, folder, FIRST_TEN)


def test_written_assessment(spark, folder, scratch_dir):
    out = assessment_jobs.write_assessment(spark, folder, scratch_dir + "/report")
    best = assessment_jobs.best_classifier(spark, folder)
    for variant in ("NP", "P"):
        assert spark_rows(spark.read.parquet(out[f"best_{variant}"])) == spark_rows(best.where(best.variant == variant))
    assert spark_rows(spark.read.parquet(out["comparison"])) == spark_rows(assessment_jobs.p_np_comparison(spark, folder))


@pytest.mark.parametrize("ext", [".json", ".provn"])
def test_file_listing(spark, folder, ext):
    assert_same(document_jobs.corpus_file_listing(spark, folder, ext), folder, LISTING.format(ext=ext))


def test_record_counts_and_written_ingest(spark, folder, scratch_dir):
    records = document_jobs.ingest_prov_documents(spark, folder).collect()
    want = {}
    for r in records:
        n = want.setdefault((r.dataset, r.kind), [0, set(), 0])
        n[0] += 1
        n[1].add(r.graph_id)
        n[2] += r.prov_type is not None
    got = {(r.dataset, r.kind): (r.records, r.documents, r.typed) for r in document_jobs.document_record_counts(spark, folder).collect()}
    assert got == {k: (n, len(graphs), typed) for k, (n, graphs, typed) in want.items()}
    out = document_jobs.write_ingest(spark, folder, scratch_dir + "/ingest")
    written = spark.read.parquet(out["records"])
    assert written.count() == len(records)
    assert spark.read.parquet(out["quarantine"]).count() == document_jobs.quarantine_bad_documents(spark, folder).count()


def test_estimates_are_close(spark, folder):
    exact = {tuple(r)[:3]: r for r in graph_jobs.feature_level_summary(spark, folder).select("dataset", "variant", "level", "distinct_features", "graphs").collect()}
    rows = graph_jobs.approx_vocab_size(spark, folder).collect()
    assert len(rows) == len(exact)
    for r in rows:
        want = exact[r.dataset, r.variant, r.level]
        assert r.graphs == want.graphs and abs(r.approx_features - want.distinct_features) <= max(5, 0.05 * want.distinct_features)
    totals = {}
    for r in graph_jobs.feature_vocab(spark, folder).collect():
        group = totals.setdefault((r.dataset, r.variant), {})
        group[r.feature] = group.get(r.feature, 0) + r.total
    top = graph_jobs.approx_top_features(spark, folder).collect()
    assert len(top) == sum(min(20, len(t)) for t in totals.values())
    for r in top:
        assert r.est_total == sorted(totals[r.dataset, r.variant].values(), reverse=True)[r["rank"] - 1] == totals[r.dataset, r.variant][r.feature]


def test_negative_levels_are_refused(spark, folder):
    with pytest.raises(ValueError):
        features.graph_features(GraphTables.from_folder(spark, folder), "NP", -1)


def test_no_sketch_is_kept_for_each_graph(spark):
    rows = [("d", f"g{i}", "NP", i % 2, f"f{i % 5}", 1) for i in range(40)]
    found = features.approx_vocab_size(spark.createDataFrame(rows, "dataset string, graph_id string, variant string, level int, feature string, n long"))
    assert sorted(map(tuple, found.collect())) == [("d", "NP", 0, 5, 20), ("d", "NP", 1, 5, 20)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line and "Aggregate" in line]
    assert sketches and not any("graph_id" in line for line in sketches)
