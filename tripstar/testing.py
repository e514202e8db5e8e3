"""Comparison of a job's DataFrame with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = ["trip_records", "legacy_trip_text", "file_arrivals", "trip_fixes"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with the raw tables registered as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "NaN") if math.isnan(v) else (0, round(v, 3)))
        elif v is None:
            out.append((-1, ""))
        else:
            out.append((0, v))
    return tuple((t, str(x)) if not isinstance(x, (int, float)) else (t, x) for t, x in out)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(df: DataFrame, sql: str, data_dir: str) -> list[str]:
    """Differences between the job's rows and the SQL's rows (empty = same).

    Rows are compared as multisets: both sides are sorted, then compared
    value by value, doubles with a relative tolerance of 1e-9.
    """
    cols, expected = duckdb_rows(sql, data_dir)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return [f"columns differ: {df.columns} vs {cols}"]
    got = sorted((tuple(r) for r in df.collect()), key=_sort_key)
    want = sorted(expected, key=_sort_key)
    if len(got) != len(want):
        return [f"row counts differ: {len(got)} vs {len(want)}"]
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_same(a, b) for a, b in zip(g, w)):
            return [f"first differing row: {g} vs {w}"]
    return []
