"""Feature numbers last while documents bring new features."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from provtypes.plans import document_jobs
from provtypes.sources.tables import read_table
from tests.conftest import data_dir


def test_later_days_extend_the_numbering(spark, scratch_dir):
    folder = os.path.join(data_dir(), "odd")
    docs, labels = read_table(spark, folder, "prov_docs"), read_table(spark, folder, "graph_labels")
    days = [r[0] for r in docs.select(F.to_date("arrived_at")).distinct().orderBy(F.to_date("arrived_at")).collect()]
    known = {}
    for day in (days[len(days) // 3], days[len(days) // 2], days[-1]):
        run = document_jobs.write_stable_vectors(spark, docs.where(F.to_date("arrived_at") <= day), labels, f"{scratch_dir}/out")
        now = {(r.dataset, r.variant, r.feature): r.number for r in spark.read.parquet(f"{run}/dictionary").collect()}
        assert known.items() <= now.items() and len(now) > len(known)
        known = now
    rows = lambda df: sorted(map(tuple, df.collect()))
    once = rows(document_jobs.stable_feature_vectors(spark, folder))
    assert rows(spark.read.parquet(f"{run}/vectors")) == once
    names = {(d, v, n): f for (d, v, f), n in known.items()}
    want = {(r.dataset, r.graph_id, r.variant, r.label): r.features for r in document_jobs.generate_training_matrices(spark, folder).collect()}
    assert {r[:4]: {names[r[0], r[2], n]: c for n, c in zip(*r[4:])} for r in once} == want
    assert all(r[4] == sorted(r[4]) for r in once)
