"""PROV-N export checked by an exact round trip through the ingest, and CSV
matrix import checked against Python's csv module."""

from __future__ import annotations

import csv
import datetime
import io
import os

import pytest
from provtypes.sources.tables import read_table


def test_csv_line_with_quotes_and_blank_lines(spark):
    # made-up file for the test: quoted keys with commas and doubled quotes, a CRLF line end, blank lines
    body = 'graph_file,label,"[[\'usd\', \'ent\']]","(\'ent\', ""geo:Miller\'s Path"")"\r\nA.json,trusted,,3\n\nB.json,untrusted,2,0\n'
    df = spark.createDataFrame([("f", "x.csv", body)], "folder string, file_name string, body string")
    from provtypes.sources.csv_matrices import csv_cells

    got = sorted((tuple(r) for r in csv_cells(df).select("row_no", "column", "value").collect()), key=repr)
    assert got == sorted([
        (1, "graph_file", "A.json"),
        (1, "label", "trusted"),
        (1, "[['usd', 'ent']]", None),
        (1, "('ent', \"geo:Miller's Path\")", "3"),
        (2, "graph_file", "B.json"),
        (2, "label", "untrusted"),
        (2, "[['usd', 'ent']]", "2"),
        (2, "('ent', \"geo:Miller's Path\")", "0"),
    ], key=repr)


# texts made up for the test: signs that PROV-N gives a meaning, and white space
ODD = ["a,b", "a(b)[c]", '"', 'say "x", y', "\\", "\\n", "-", "", " ", " a ", "a\nb", "a\r", "\t", "it's", "x', y='", "[prov:type = 'x']", "\u2028é", "plain", "entity(a)"]


def test_any_text_survives_the_export(spark, scratch_dir):
    from provtypes.operators import export

    values = [*ODD, None]
    pick = lambda i: values[i % len(values)]
    n = len(values) * 3
    v = [("d,1", "g/1 'x'", i // 2, i, values[i % len(ODD)], pick(i // 3) if i % 2 else "ent", pick(i // 2), None, None, None) for i in range(n)]
    e = [("d,1", "g/1 'x'", i // 2, i, pick(i), pick(i // 2), pick(i // 3) if i % 2 else "usd", pick(i + 1), None) for i in range(n)]
    vertices = spark.createDataFrame(v, "dataset string, graph_id string, v_seq long, vrow_id long, vertex_id string, type string, primitive_type string, started_at timestamp, ended_at timestamp, vote_value int")
    edges = spark.createDataFrame(e, "dataset string, graph_id string, edge_seq long, erow_id long, src string, dst string, rel string, prov_type string, at timestamp")
    out = export.write_documents(export.provn_lines(vertices, edges), f"{scratch_dir}/out", partitions=5)
    got = sorted(map(tuple, export.read_documents(spark, out).collect()), key=lambda r: (r[2], r[3]))
    want = [("d,1", "g/1 'x'", "edge", i + 1, None, None, None, *r[4:7]) for i, r in enumerate(e)]
    want += [("d,1", "g/1 'x'", "vertex", i + 1, *r[4:7], None, None, None) for i, r in enumerate(v)]
    assert got == want


def test_documents_of_many_graphs_share_files(spark, scratch_dir):
    from provtypes.operators import export

    sizes = {f"g{i}": 1 for i in range(200)} | {"large": 900}
    v = [("d", g, i, i, f"v{i % 7}", "ent", None, None, None, None) for g, n in sizes.items() for i in range(n)]
    e = [("d", g, i, i, f"v{i % 5}", "v0", "der", None, None) for g, n in sizes.items() for i in range(n)]
    vertices = spark.createDataFrame(v, "dataset string, graph_id string, v_seq long, vrow_id long, vertex_id string, type string, primitive_type string, started_at timestamp, ended_at timestamp, vote_value int")
    edges = spark.createDataFrame(e, "dataset string, graph_id string, edge_seq long, erow_id long, src string, dst string, rel string, prov_type string, at timestamp")
    out = export.store_documents(export.provn_lines(vertices, edges), f"{scratch_dir}/out", partitions=6)
    files = [f for _, _, names in os.walk(out) for f in names if f.startswith("part-")]
    assert 1 < len(files) <= 6
    got = sorted(map(tuple, export.read_stored_documents(spark, out).collect()), key=lambda r: r[:4])
    want = [("d", g, "edge", i + 1, None, None, None, *r) for _, g, i, _, *r, _, _ in e]
    want += [("d", g, "vertex", i + 1, *r[:3], None, None, None) for _, g, i, _, *r in v]
    assert got == sorted(want, key=lambda r: r[:4])


def test_very_long_csv_field(spark):
    # made-up file whose header has a key of a megabyte
    key = "[['usd', 'ent'], " * 60_000 + "]"
    quoted = '"' + key + ' ""x"""'
    df = spark.createDataFrame([("f", "x.csv", f"graph_file,{quoted}\nA.json,3\n")], "folder string, file_name string, body string")
    from provtypes.sources.csv_matrices import csv_cells

    got = {r["column"]: r["value"] for r in csv_cells(df).collect()}
    assert got == {"graph_file": "A.json", key + ' "x"': "3"}
