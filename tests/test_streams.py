"""A stream takes all waiting files in few batches, whatever their number."""

from __future__ import annotations

import datetime
import os

from provtypes.streaming import documents, tables

FILES = 12
DAY = datetime.datetime(2024, 1, 1)


def _arrivals(spark, scratch_dir, schema, row):
    """A folder with one file for each of ``FILES`` made-up rows."""
    for i in range(FILES):
        spark.createDataFrame([row(i)], schema).coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, "source"))
    return [os.path.join(scratch_dir, name) for name in ("source", "out", "checkpoint")]


def _batches(query):
    query.awaitTermination()
    return sum(p["numInputRows"] > 0 for p in query.recentProgress)


def test_waiting_rows_are_loaded_together(spark, scratch_dir):
    row = lambda i: (i // 2, "d", "g", i // 2, "a", "b", "der", None, None, DAY)
    source, out, checkpoint = _arrivals(spark, scratch_dir, tables.EDGE_SCHEMA, row)
    assert _batches(tables.start_row_ingest(spark, source, out, checkpoint)) == 1
    assert sorted(r["erow_id"] for r in tables.loaded_rows(spark, out).collect()) == list(range(FILES // 2))


def test_waiting_labels_are_merged_together(spark, scratch_dir):
    row = lambda i: ("g.json", "d", f"label {i}", DAY + datetime.timedelta(days=i))
    source, out, checkpoint = _arrivals(spark, scratch_dir, tables.LABEL_SCHEMA, row)
    assert _batches(tables.start_label_updates(spark, source, out, checkpoint)) == 1
    assert [tuple(r) for r in tables.current_labels(spark, out).collect()] == [("d", "g.json", "g", f"label {FILES - 1}", FILES)]


def test_labels_are_merged_without_streaming_state(spark, scratch_dir):
    row = lambda i: (f"g{i % 3}.json", "d", f"label {i}", DAY + datetime.timedelta(days=i))
    source, out, checkpoint = _arrivals(spark, scratch_dir, tables.LABEL_SCHEMA, row)
    query = tables.start_label_updates(spark, source, out, checkpoint)
    query.awaitTermination()
    assert not any(p["stateOperators"] for p in query.recentProgress)
    # a row older than the stored one and a file that was not there before
    late = [("g0.json", "d", "old", DAY - datetime.timedelta(days=1)), ("new.json", "d", "first", DAY)]
    spark.createDataFrame(late, tables.LABEL_SCHEMA).write.mode("append").parquet(source)
    tables.start_label_updates(spark, source, out, checkpoint).awaitTermination()
    found = {r["graph_file"]: (r["label"], r["versions"]) for r in tables.current_labels(spark, out).collect()}
    assert found == {"g0.json": ("label 9", 5), "g1.json": ("label 10", 4), "g2.json": ("label 11", 4), "new.json": ("first", 1)}


def _documents(spark, scratch_dir, features):
    """The log after ``FILES`` deliveries of one made-up document, which grows."""
    body = lambda i: "\n".join(["document", "default <urn:d/>", *(f"entity(e{n})" for n in range(i + 1)), "endDocument"])
    row = lambda i: (i, "d", "g.provn", "provn", body(i), DAY + datetime.timedelta(days=i))
    source, out, checkpoint = _arrivals(spark, scratch_dir, documents.DOC_SCHEMA, row)
    assert _batches(documents.start(spark, source, out, checkpoint, features=features)) == 1
    return out


def test_waiting_documents_are_parsed_together(spark, scratch_dir):
    records = documents.current_records(spark, _documents(spark, scratch_dir, False))
    assert records.where("kind = 'entity'").count() == FILES


def test_features_of_waiting_documents_are_counted_together(spark, scratch_dir):
    found = documents.current_features(spark, _documents(spark, scratch_dir, True))
    assert [tuple(r) for r in found.where("variant = 'NP'").collect()] == [("d", "g", "NP", 0, "ent", FILES)]
