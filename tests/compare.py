"""Helpers that compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("crimes_2010s", "crimes_2020s", "police_stations", "mo_code_lines", "zip_census", "zip_income",
          "status_updates", "street_cameras")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(norm(v, 6))) for v in row)


def assert_same_rows(spark_rows, duck_rows, digits: int = 9):
    """Same multiset of rows; floats agree to about nine significant digits."""
    a = sorted((tuple(norm(x, 15) for x in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(norm(x, 15) for x in r) for r in duck_rows), key=_sort_key)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return
    ca, cb = bag(spark_rows, digits), bag(duck_rows, digits)
    only_a = list((ca - cb).items())[:5]
    only_b = list((cb - ca).items())[:5]
    raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}")
