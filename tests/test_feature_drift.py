"""Vocabulary growth per arrival day against a plain restatement."""

from __future__ import annotations

import datetime
import os

from provtypes.operators import features as feat
from provtypes.plans import document_jobs
from tests.conftest import data_dir


def test_vocabulary_growth_counts_each_feature_once(spark):
    # made-up graphs: "c" has no feature at level 1, "d" belongs to another dataset
    day = lambda d: datetime.date(2024, 3, d)
    arrivals = spark.createDataFrame([("x", "a", day(1)), ("x", "b", day(1)), ("x", "c", day(4)), ("y", "d", day(2))], "dataset string, graph_id string, day date")
    rows = [("x", "a", 0, "ent"), ("x", "a", 1, "u"), ("x", "b", 0, "ent"), ("x", "b", 0, "act"), ("x", "c", 0, "agt"), ("x", "c", 0, "ent"), ("y", "d", 0, "ent")]
    features = spark.createDataFrame([(d, g, "NP", lv, f, 1) for d, g, lv, f in rows], "dataset string, graph_id string, variant string, level int, feature string, n long")
    got = {(r["dataset"], r["variant"], r["level"], r["day"].day): tuple(r)[4:] for r in feat.vocabulary_growth(features, arrivals, 1).collect()}
    assert len(got) == 3 * 2 * 2
    assert got["x", "NP", 0, 1] == (2, 2, 2, 2)
    assert got["x", "NP", 0, 4] == (1, 2, 1, 3)
    assert got["x", "NP", 1, 1] == (2, 1, 1, 1)
    assert got["x", "NP", 1, 4] == (1, 0, 0, 1)
    assert got["y", "NP", 0, 2] == (1, 1, 1, 1)
    assert got["y", "P", 1, 2] == (1, 0, 0, 0)


def test_every_accepted_delivery_counts(spark):
    folder = os.path.join(data_dir(), "odd")
    rows = document_jobs.feature_drift_by_arrival(spark, folder).collect()
    of = lambda r: (r["dataset"], r["variant"], r["level"])
    assert len({(*of(r), r["day"]) for r in rows}) == len(rows)
    total = {}
    for r in sorted(rows, key=lambda r: r["day"]):
        total[of(r)] = total.get(of(r), 0) + r["new_features"]
        assert r["vocabulary"] == total[of(r)] and r["new_features"] <= r["features"]
    docs = document_jobs.provdocs.parse_documents(document_jobs.read_table(spark, folder, "prov_docs"))
    assert sum(r["documents"] for r in rows if of(r)[1:] == ("NP", 0)) == docs.where("reason IS NULL").count()
