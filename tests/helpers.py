"""Test helpers: DuckDB views over the feed tables and result comparison."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ["green_trips", "yellow_trips", "taxi_zones", "feed_arrivals"]


def duck(base: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(got, expected, rel=1e-9):
    got = sorted([tuple(_norm(x) for x in r) for r in got], key=_sort_key)
    expected = sorted([tuple(_norm(x) for x in r) for r in expected], key=_sort_key)
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)}"
    for a, b in zip(got, expected):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
