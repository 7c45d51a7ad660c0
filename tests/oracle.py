"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from lanelens.plans.reference_sql import reference_sql

SOURCE_TABLES = ("lane_views", "asset_selects", "playback_requests", "video_views", "notes")


def duck(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


REL_TOL = 1e-9


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01")) if value == value.quantize(decimal.Decimal("0.01")) else value
    return value


def _exact_part(row) -> tuple:
    """The row with floats replaced by a marker (floats are compared with a tolerance afterwards)."""
    return tuple("<float>" if isinstance(v, float) else _norm(v) for v in row)


def _floats(row) -> tuple:
    return tuple(v for v in row if isinstance(v, float))


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(
        (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=REL_TOL, abs_tol=1e-12) for x, y in zip(a, b))


def expected_rows(folder, name: str, sql: str | None = None):
    con = duck(folder)
    return con.execute(sql or reference_sql(name)).fetchall()


def assert_same_rows(actual, expected, context: str = "") -> None:
    """Same multiset of rows; floats equal within a relative tolerance of 1e-9."""
    def grouped(rows):
        out: dict = {}
        for row in rows:
            out.setdefault(_exact_part(row), []).append(_floats(row))
        return out

    a, e = grouped(actual), grouped(expected)
    problems = []
    if set(a) != set(e) or any(len(a[k]) != len(e[k]) for k in a if k in e):
        only_a = [k for k in a if k not in e or len(a[k]) != len(e.get(k, []))][:5]
        only_e = [k for k in e if k not in a or len(e[k]) != len(a.get(k, []))][:5]
        problems.append(f"only in result: {only_a}\n only expected: {only_e}")
    else:
        for k in a:
            left, right = sorted(a[k]), sorted(e[k])
            if not all(_close(x, y) for x, y in zip(left, right)):
                problems.append(f"values differ for {k}: {left[:3]} vs {right[:3]}")
                break
    if problems:
        raise AssertionError(f"{context}: {len(list(actual))} rows vs {len(list(expected))} expected;\n "
                             + "\n ".join(problems))


def key(row):
    """Sort key that orders None first and mixes types safely."""
    return tuple((v is not None, str(type(v)), v if not isinstance(v, (dt.date,)) else v.isoformat()) for v in row)
