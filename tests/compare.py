"""Comparison of Spark results with DuckDB results of independent SQL statements."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["graph_vertices", "graph_edges", "graph_labels", "prov_docs", "clf_results", "repro_csv"]


def norm(x):
    if x is None:
        return None
    if isinstance(x, float):
        return None if math.isnan(x) else round(x, 9)
    if isinstance(x, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in x.items()))
    if isinstance(x, (list, tuple)):
        return tuple(norm(v) for v in x)
    if isinstance(x, datetime.datetime):
        return x.replace(tzinfo=None) if x.tzinfo is None else x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(x, "asDict"):
        return tuple(norm(v) for v in x)
    return x


def spark_rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    rows = rel.fetchall()
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(df, folder: str, sql: str):
    got = spark_rows(df)
    want = duck_rows(folder, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
