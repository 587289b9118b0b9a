"""Helpers to compare a Spark result with an independent DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from shaftwatch.sources.tables import TABLES, table_path


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(base_dir, name)
        if os.path.exists(path):
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = f"{x:.6g}"
        out.append((x is None, str(x)))
    return tuple(out)


def assert_same_rows(got: list[tuple], want: list[tuple], tol: float = 1e-9,
                     ordered: bool = False) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not (
        len(g) == len(w) and all(_close(x, y, tol) for x, y in zip(g, w)))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"


def check_against_sql(df, base_dir: str, sql: str, tol: float = 1e-9,
                      ordered: bool = False) -> int:
    """Assert ``df`` equals the DuckDB query; returns the row count."""
    got = spark_rows(df)
    want = duck_rows(duck(base_dir), sql)
    assert_same_rows(got, want, tol=tol, ordered=ordered)
    return len(got)
