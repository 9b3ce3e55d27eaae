"""Helpers to compare Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{tables_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0.0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def rows_of(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns=None) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        data = [tuple(r[i] for i in idx) for r in data]
        names = list(columns)
    return names, data


def assert_same_rows(actual: list[tuple], expected: list[tuple], digits: int = 9) -> None:
    a = sorted((_norm(r, digits) for r in actual), key=repr)
    e = sorted((_norm(r, digits) for r in expected), key=repr)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


def assert_matches_sql(df, con, sql: str, digits: int = 9) -> None:
    """The DataFrame and the reference SQL return the same bag of rows."""
    names, expected = duck_rows(con, sql, df.columns)
    assert_same_rows(rows_of(df), expected, digits)
