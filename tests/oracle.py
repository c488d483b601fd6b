"""Compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ("reviews", "review_lines", "products")


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, base_dir: str, ordered: bool = False):
    """Spark ``df`` and DuckDB ``sql`` return the same columns and rows."""
    cols, expected = duck_rows(sql, base_dir)
    got = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
        assert g == e
    else:
        g, e = normalise(got), normalise(expected)
        assert len(g) == len(e), (len(g), len(e))
        for a, b in zip(g, e):
            assert a == b, (a, b)
