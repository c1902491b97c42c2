"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from mercato.schema import TABLE_NAMES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records):
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_rows(df):
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str):
    return _rows(con.sql(sql).fetchall())


def assert_same(df, con, sql: str):
    """Same columns (by name), same row multiset, numbers equal within rounding noise."""
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    got, want = spark_rows(df), _rows(rel.fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"


def assert_frames_close(a, b):
    """Two Spark results hold the same rows, numbers equal within rounding noise."""
    assert list(a.columns) == list(b.columns)
    left, right = spark_rows(a), spark_rows(b)
    assert len(left) == len(right)
    for x, y in zip(left, right):
        assert all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
