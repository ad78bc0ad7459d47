"""The warehouse build: raw inputs to staged, cleaned, daily, dimension and star fact tables,
the live tables and the current fact, then every declared check.

Tables are written once each and later steps read the stored copies, so no step
recomputes its inputs from raw files. Reading and daily tables are partitioned by
month, so period reports and backfills prune to the months they need.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import runtime, schema
from gridmart.functions import expressions as X
from gridmart.operators import cleaning, daily, incremental, quality, star
from gridmart.plans import inputs
from gridmart.sources import readers, sinks

MONTH = incremental.MONTH

STAR_TABLES = ("staged_history", "region_peaks", "readings", "daily", "staged_weather", "dim_time", "dim_geography",
               "dim_temperature", "fact_daily")

NOT_NULL = {
    "staged_history": ("ts", "region_code", "consumption"),
    "staged_weather": ("day", "region_code", "tmean"),
    "dim_time": ("time_id", "date"),
    "dim_geography": ("geography_id", "region_code"),
    "dim_temperature": ("temperature_id", "degree"),
    "fact_daily": ("time_id", "geography_id", "consumption_gwh", "production_gwh"),
}

UNIQUE = {
    "dim_time": ("time_id", "date"),
    "dim_geography": ("geography_id", "region_code"),
    "dim_temperature": ("temperature_id", "degree"),
}

# Keys of the star fact and the dimension each must be found in.
RELATIONSHIPS = {"time_id": "dim_time", "geography_id": "dim_geography"}

UNIQUE_KEYS = {"daily": ("day", "region_code"), "current_fact": ("date", "region_code")}


def _month_bounds(first_month: str, last_month: str) -> tuple[dt.date, dt.date]:
    y1, m1 = (int(x) for x in first_month.split("-"))
    y2, m2 = (int(x) for x in last_month.split("-"))
    end = dt.date(y2 + (m2 == 12), m2 % 12 + 1, 1)
    return dt.date(y1, m1, 1), end


def _peaks_path(target: str) -> str:
    return f"{target.rstrip('/')}_peaks"


def _stale_path(target: str) -> str:
    return f"{target.rstrip('/')}_stale_months"


def build_daily_table(spark: SparkSession, data_dir: str, target: str) -> None:
    """Write the full daily table, partitioned by month, and the region peaks it rests on beside it."""
    staged = inputs.staged_history(spark, data_dir)
    sinks.publish_table(cleaning.region_peaks_wide(cleaning.zero_filled_readings(staged)), _peaks_path(target))
    peaks = star.broadcast_if_small(readers.read_table(spark, _peaks_path(target)), store=False)
    readings = cleaning.clean_readings(staged, peaks=peaks)
    sinks.publish_table(incremental.with_month(daily.build_daily(readings), "day"), target, [MONTH])


def stale_months(spark: SparkSession, target: str) -> list[dt.date]:
    """Months of the daily table whose load factors rest on a peak that was surpassed since."""
    path = _stale_path(target)
    return sorted(r[0] for r in readers.read_table(spark, path).collect()) if sinks.table_exists(spark, path) else []


def _set_stale_months(spark: SparkSession, target: str, months: set[dt.date]) -> None:
    if months != set(stale_months(spark, target)):
        sinks.publish_table(spark.createDataFrame([(m,) for m in sorted(months)], f"{MONTH} date").coalesce(1),
                            _stale_path(target))


def backfill_daily(spark: SparkSession, data_dir: str, target: str, first_month: str, last_month: str) -> None:
    """Recompute the daily rows of the given months and replace only those partitions; stored
    months that no longer have any reading become empty.

    Only readings of the range are read. Load factors need each region's peak over all history: it is
    stored beside the table and merged with the peaks of the range. Where the range surpasses a stored
    peak, older months keep their rows but are noted as stale (``stale_months``, ``backfill_stale``).
    """
    start, end = _month_bounds(first_month, last_month)
    _backfill(spark, data_dir, target, start, end, None)


def backfill_stale(spark: SparkSession, data_dir: str, target: str) -> list[dt.date]:
    """Recompute all stale months and return them."""
    months = stale_months(spark, target)
    if months:
        _backfill(spark, data_dir, target, months[0], months[-1] + dt.timedelta(days=31), months)
    return months


@runtime.temporary_tables()
def _backfill(spark: SparkSession, data_dir: str, target: str, start: dt.date, end: dt.date,
              months: list[dt.date] | None) -> None:
    """Recompute the months from ``start`` to before ``end``, or those of them that ``months`` names."""
    staged = incremental.with_month(inputs.staged_history(spark, data_dir).where(X.period_range("ts", start, end)), "ts")
    staged = incremental.in_months(staged, months).drop(MONTH)
    stored_peaks = readers.read_table(spark, _peaks_path(target))
    peaks = runtime.cut_lineage(cleaning.merge_peaks(
        stored_peaks, cleaning.region_peaks_wide(cleaning.zero_filled_readings(staged))))
    stored = readers.read_table(spark, target)
    in_range = (F.col(MONTH) >= F.lit(start)) & (F.col(MONTH) < F.lit(end))
    if months is not None:
        in_range &= F.col(MONTH).isin(months)
    surpassed = cleaning.surpassed_days(stored.where(~in_range), stored_peaks, peaks)
    stale = {r[0] for r in surpassed.select(MONTH).distinct().collect()}  # at most one row a month

    # Stale months are noted before the peaks that make them stale, so a run cut short is simply run again.
    _set_stale_months(spark, target, stale | set(stale_months(spark, target)))
    readings = cleaning.clean_readings(staged, peaks=star.broadcast_if_small(peaks, store=False))
    rebuilt = runtime.cut_lineage(incremental.with_month(daily.build_daily(readings), "day"))
    emptied = stored.where(in_range).select(MONTH).distinct().join(
        rebuilt.select(MONTH).distinct(), MONTH, "left_anti").collect()
    sinks.overwrite_partitions(rebuilt, target, [MONTH])
    for row in emptied:  # at most one per month of the range
        sinks.empty_partition(spark, target, MONTH, row[0])
    if not peaks.exceptAll(stored_peaks).isEmpty():
        sinks.publish_table(peaks, _peaks_path(target))
    done = set(months) if months is not None else {m for m in stale_months(spark, target) if start <= m < end}
    _set_stale_months(spark, target, set(stale_months(spark, target)) - done)


def read_daily_range(spark: SparkSession, target: str, first_month: str, last_month: str) -> DataFrame:
    start, end = _month_bounds(first_month, last_month)
    d = readers.read_table(spark, target)
    return d.where((F.col(MONTH) >= F.lit(start)) & (F.col(MONTH) < F.lit(end))).drop(MONTH)


def build_star(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """Build the staged, cleaned, daily and star tables under ``root``; returns the path of each."""
    p = {t: os.path.join(root, t) for t in STAR_TABLES}
    staged = inputs.staged_history(spark, data_dir)
    sinks.publish_table(incremental.with_month(staged, "ts"), p["staged_history"], [MONTH])
    staged = readers.read_table(spark, p["staged_history"]).drop(MONTH)

    sinks.publish_table(cleaning.region_peaks_wide(cleaning.zero_filled_readings(staged)), p["region_peaks"])
    peaks = star.broadcast_if_small(readers.read_table(spark, p["region_peaks"]), store=False)
    readings = cleaning.clean_readings(staged, peaks=peaks)
    sinks.publish_table(incremental.with_month(readings, "ts"), p["readings"], [MONTH])
    readings = readers.read_table(spark, p["readings"]).drop(MONTH)

    sinks.publish_table(incremental.with_month(daily.build_daily(readings), "day"), p["daily"], [MONTH])
    daily_rows = readers.read_table(spark, p["daily"]).drop(MONTH)

    sinks.publish_table(inputs.staged_weather(spark, data_dir), p["staged_weather"])
    weather = readers.read_table(spark, p["staged_weather"])
    sinks.publish_table(star.build_dim_time(daily_rows), p["dim_time"])
    sinks.publish_table(star.build_dim_geography(daily_rows), p["dim_geography"])
    sinks.publish_table(star.build_dim_temperature(inputs.weather(spark, data_dir)), p["dim_temperature"])
    dims = {k: star.broadcast_if_small(readers.read_table(spark, p[k]), store=False)
            for k in ("dim_time", "dim_geography", "dim_temperature")}
    fact = star.build_fact_daily(daily_rows, weather, dims["dim_time"], dims["dim_geography"], dims["dim_temperature"])
    sinks.publish_table(incremental.with_month(fact, "date"), p["fact_daily"], [MONTH])
    return p


def build(spark: SparkSession, data_dir: str, root: str, run_time: dt.datetime | None = None) -> dict[str, str]:
    """Build every warehouse table under ``root``, live tables and current fact included."""
    p = build_star(spark, data_dir, root)
    p["current_fact"] = os.path.join(root, "current_fact")
    daily_rows = readers.read_table(spark, p["daily"]).drop(MONTH)
    store = incremental.LiveStore(os.path.join(root, "live"))
    p["live_daily"] = store.daily
    incremental.refresh_live_daily(spark, inputs.staged_live(spark, data_dir), store, full_refresh=True)
    incremental.refresh_current_fact(spark, daily_rows, incremental.read_live_daily(spark, store),
                                     p["current_fact"], run_time=run_time, full_refresh=True)
    return p


def load_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {t: readers.read_table(spark, path) for t, path in paths.items()}


def quality_report(tables: dict[str, DataFrame], failures_dir: str | None = None) -> DataFrame:
    """Failure counts of every declared check on the given tables, one row per check;
    offending rows are stored under ``failures_dir``, one partition per check.

    Pass some of the tables to check only those; relationships need both of their sides.

    Large tables are read once per kind of check: all not-null columns of a table in one
    pass, both fact relationships in one pass."""
    def offending(name: str, table: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                           F.to_json(F.struct(*rows.columns)).alias("row"))

    required = {t: c for t, c in NOT_NULL.items() if t in tables}
    parts = [quality.not_null_violations(tables, required).drop("column_name")] if required else []
    for t, cols in UNIQUE.items():
        for c in cols if t in tables else ():
            parts.append(offending(f"unique:{t}.{c}", t, quality.check_unique(tables[t], c)))
    sides = [(key, tables[dim], key) for key, dim in RELATIONSHIPS.items() if {"fact_daily", dim} <= tables.keys()]
    if sides:
        fact = tables["fact_daily"]
        parts.append(quality.orphan_rows(fact, sides).select(
            F.concat(F.lit("relationship:fact_daily."), F.col("check_name")).alias("check_name"),
            F.lit("fact_daily").alias("table_name"), F.to_json(F.struct(*fact.columns)).alias("row")))
    if "current_fact" in tables:
        parts.append(offending("accepted_values:current_fact.status", "current_fact", quality.check_accepted_values(
            tables["current_fact"], "status", schema.ACCEPTED_STATUSES)))
    for t, keys in UNIQUE_KEYS.items():
        if t in tables:
            parts.append(offending(f"unique_key:{t}.{'_'.join(keys)}", t, quality.check_unique_key(tables[t], list(keys))))
    violations = parts[0]
    for part in parts[1:]:
        violations = violations.unionByName(part)
    if failures_dir:
        violations = sinks.store_failures(violations, failures_dir)
    names = [(r, ) for r in _check_names(tables)]
    all_checks = violations.sparkSession.createDataFrame(names, "check_name string")
    counts = violations.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
    return all_checks.join(counts, "check_name", "left").select(
        "check_name",
        F.split("check_name", "[:.]")[1].alias("table_name"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
    )


def _check_names(tables: dict[str, DataFrame]) -> list[str]:
    names = [f"not_null:{t}.{c}" for t, cols in NOT_NULL.items() if t in tables for c in cols]
    names += [f"unique:{t}.{c}" for t, cols in UNIQUE.items() if t in tables for c in cols]
    names += [f"relationship:fact_daily.{key}" for key, dim in RELATIONSHIPS.items() if {"fact_daily", dim} <= tables.keys()]
    names += ["accepted_values:current_fact.status"] if "current_fact" in tables else []
    return names + [f"unique_key:{t}.{'_'.join(keys)}" for t, keys in UNIQUE_KEYS.items() if t in tables]


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each built table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
             for t, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
