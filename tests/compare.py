"""Helpers to compare a Spark result with rows from DuckDB or from a hand-written expectation.

Rows are matched as multisets. Floating-point columns are compared with a relative tolerance, since
sums and means over shuffled groups may differ in their last bits.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import defaultdict

import duckdb

LANDED_TABLES = ["bar_feed", "trade_feed", "icon_loads", "lake_files", "metric_samples", "catalog_objects"]
REL_TOL = 1e-9
ABS_TOL = 1e-12


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _split(row):
    """Exact part (everything but floats) and float part of a row."""
    vals = [_norm(v) for v in row]
    exact = tuple("<float>" if isinstance(v, float) else v for v in vals)
    floats = tuple(v for v in vals if isinstance(v, float))
    return exact, floats


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=REL_TOL, abs_tol=ABS_TOL):
            return False
    return True


def _group(rows):
    g = defaultdict(list)
    for r in rows:
        exact, floats = _split(r)
        g[exact].append(floats)
    return g


def assert_same_rows(actual_rows, expected_rows, columns=None):
    a, e = _group(actual_rows), _group(expected_rows)
    problems = []
    for key in set(a) | set(e):
        got, want = sorted(a.get(key, [])), sorted(e.get(key, []))
        if len(got) != len(want) or not all(_close(x, y) for x, y in zip(got, want)):
            problems.append((key, got[:3], want[:3]))
    if problems:
        raise AssertionError(
            f"{len(actual_rows)} rows vs {len(expected_rows)} expected; columns={columns}; "
            f"{len(problems)} differing keys, e.g. (key, produced, expected): {problems[:4]}"
        )


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
