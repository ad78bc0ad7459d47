"""Helpers that compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("power_history", "power_live", "daily_weather", "day_revisions")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    return v


def _coarse(v):
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, f"{v:.4g}")
    return (v is None, str(v))


def _key(row):
    return tuple(_coarse(x) for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def _rows_equal(x, y) -> bool:
    return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def diff(spark_result, duck_result, limit: int = 5):
    """Return a short description of the first differences, or '' when equal.

    Rows are matched after sorting; doubles compare with a relative tolerance of 1e-9, so
    last-bit differences of floating-point sums do not count.
    """
    a, b = normalize(spark_result), normalize(duck_result)
    if len(a) == len(b) and all(_rows_equal(x, y) for x, y in zip(a, b)):
        return ""
    bad = [(x, y) for x, y in zip(a, b) if not _rows_equal(x, y)][:limit]
    return f"rows spark={len(a)} duck={len(b)}\nfirst differing pairs (spark, duck): {bad}"
