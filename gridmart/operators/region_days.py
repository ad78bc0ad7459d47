"""The current state of every region-day, kept up to date from three sources.

History readings, live snapshots and published revisions arrive in deliveries of any size and order.
Each source is merged in a way that may be repeated: a stored reading counts as often as the delivery
that held it most often, live readings keep their latest version, and revisions never change. Months that a
delivery touches are noted; what is known of their region-days is then ranked, and only months in which a
day changed are rewritten. Logs are written last, so an interrupted run is simply run again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import runtime, schema
from gridmart.functions import expressions as X
from gridmart.operators import cleaning, daily, incremental, star
from gridmart.sources import deliveries, readers, sinks

MONTH = incremental.MONTH
KEYS = ("date", "region_code")
HISTORY, LIVE, REVISION = "history", "live", "revision"

FACT_COLUMNS = (
    "date", "region_code", "time_id", "geography_id", "status", "source", "revision_id", "consumption_gwh",
    "thermal_gwh", "nuclear_gwh", "solar_gwh", "hydro_gwh", "pumping_gwh", "bio_gwh", "wind_gwh", "exchanges_gwh",
    "production_gwh", "renewable_gwh", "coverage",
)


class RegionDayStore:
    """Folders of the stored tables under one root."""

    def __init__(self, root: str):
        self.live = incremental.LiveStore(os.path.join(root, "live"))
        self.history = os.path.join(root, "history_readings")
        self.history_daily = os.path.join(root, "history_daily")
        self.fact = os.path.join(root, "region_days")
        self.dim_time = os.path.join(root, "dim_time")
        self.dim_geography = os.path.join(root, "dim_geography")
        self.applied_history = os.path.join(root, "applied_history")
        self.applied_revisions = os.path.join(root, "applied_revisions")
        self.changes = os.path.join(root, "changed_months")
        self.handled = os.path.join(root, "handled_changes")
        self.handled_live = os.path.join(root, "handled_live_changes")


def _unapplied(rows: DataFrame, log: str, full_refresh: bool) -> DataFrame:
    """Rows of the months that were not applied yet with exactly these rows."""
    return rows if full_refresh else deliveries.unapplied(rows, log, MONTH)


def compact_logs(spark: SparkSession, store: RegionDayStore) -> None:
    """Shorten the store's logs, which grow with every update. Run it between updates."""
    incremental.compact_logs(spark, store.live)
    for log in (store.applied_history, store.applied_revisions):
        deliveries.compact(spark, log, MONTH)
    incremental.compact_changes(spark, store.changes)


def merge_copies(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Counted rows of two deliveries: equal rows are one, with the larger of their counts."""
    both = sinks.append_new_columns(stored, incoming)
    return both.groupBy(*[c for c in both.columns if c != "copies"]).agg(F.max("copies").alias("copies"))


def _history_days(readings: DataFrame) -> DataFrame:
    """Daily sums of counted readings."""
    counted = cleaning.zero_filled_readings(readings)
    return daily.build_daily(counted.withColumns({c: F.col(c) * F.col("copies") for c in daily.DAILY_SUMS}), ratios=())


@runtime.temporary_tables()
def refresh_history(spark: SparkSession, staged: DataFrame, store: RegionDayStore, full_refresh: bool = False) -> None:
    """Add delivered readings to the stored ones and recompute the daily sums of their months.

    Columns that the readings have gained are stored, NULL on older rows.
    """
    batch = _unapplied(incremental.with_month(staged, "ts"), store.applied_history, full_refresh)
    with runtime.small_files(spark):
        batch = runtime.cut_lineage(batch)
    empty = batch.isEmpty()
    if empty and not full_refresh:
        return
    counted = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("copies"))
    if full_refresh or not sinks.table_exists(spark, store.history):
        with runtime.small_scans(spark):
            sinks.publish_table(counted, store.history, [MONTH])
        touched = counted if empty else readers.read_table(spark, store.history)
        sinks.publish_table(incremental.with_month(_history_days(touched), "day"), store.history_daily, [MONTH])
    else:
        with runtime.scratch_dir(spark, "history_merge") as staging:
            with runtime.small_scans(spark), runtime.small_tasks(spark, sinks.WRITE_PORTION):
                sinks.merge_into_partitions(spark, counted, store.history, MONTH, merge_copies, staging=staging)
            if sinks.table_exists(spark, store.history_daily):
                days = incremental.with_month(_history_days(spark.read.parquet(staging)), "day")
                sinks.overwrite_partitions(days, store.history_daily, [MONTH])
            else:  # the run that stored the first readings was interrupted
                every = readers.read_table(spark, store.history)
                sinks.publish_table(incremental.with_month(_history_days(every), "day"), store.history_daily, [MONTH])
    incremental.note_changes(batch, store.changes)
    deliveries.note(batch, store.applied_history, MONTH, replace=full_refresh)


def candidates(history_daily: DataFrame | None, live_daily: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version of a region-day from the three sources, with daily sums in MW.

    Of several history rows of a day the one with the smallest nature, then label, counts. Columns that
    revisions have gained are kept.
    """
    known = {c for c, _ in schema.REVISION_COLUMNS} | {MONTH}
    out = cleaning.zero_fill(revisions.where("region_code IS NOT NULL"), daily.DAILY_SUMS).select(
        F.col("day").alias("date"), "region_code", "status", F.lit(REVISION).alias("source"), "revision_id",
        "updated_at", *daily.DAILY_SUMS, *[c for c in revisions.columns if c not in known])
    out = out.unionByName(live_daily.select(
        F.col("day").alias("date"), "region_code", "status", F.lit(LIVE).alias("source"), "updated_at",
        *daily.DAILY_SUMS), allowMissingColumns=True)
    if history_daily is not None:
        order = [F.col("nature").asc_nulls_last(), F.col("region").asc_nulls_last()]
        days = incremental.best_version(history_daily, ["day", "region_code"], order)
        out = out.unionByName(days.select(
            F.col("day").alias("date"), "region_code", F.lit(schema.HISTORY_STATUS).alias("status"),
            F.lit(HISTORY).alias("source"), *daily.DAILY_SUMS), allowMissingColumns=True)
    return out.withColumn("priority", X.status_priority("status"))


def precedence() -> list[Column]:
    """Best status, history first, latest update, a revision before a live figure, largest revision id."""
    return [F.col("priority").desc(), (F.col("source") == HISTORY).desc(), F.col("updated_at").desc_nulls_last(),
            (F.col("source") == REVISION).desc(), F.col("revision_id").desc_nulls_last()]


def with_energy(days: DataFrame) -> DataFrame:
    """Daily MW sums as GWh figures and coverage, rounded as exact decimals (1,005 MW give 1.01)."""
    exact = lambda c: c.cast("decimal(18,0)")
    gwh = lambda c: X.round_decimal(exact(c) / F.lit(1000).cast("decimal(4,0)"), 2)
    production = X.total_production(include_pumping=False)
    share = exact(production * 100) / exact(F.col("consumption"))
    figures = {f"{c}_gwh": gwh(F.col(c)) for c in daily.DAILY_SUMS}
    figures |= {"production_gwh": gwh(production),
                "renewable_gwh": gwh(X.renewable_production(include_pumping=False)),
                "coverage": F.when(F.col("consumption") != 0, X.round_decimal(share, 2))}
    return days.withColumns(figures).drop(*daily.DAILY_SUMS)


def extend_dimension(spark: SparkSession, keys: DataFrame, target: str, key: str, id_name: str,
                     full_refresh: bool = False) -> DataFrame:
    """Give every new value of ``key`` the next free id; known ones keep theirs. Returns the stored dimension."""
    keys = keys.select(key).distinct()
    if full_refresh or not sinks.table_exists(spark, target):
        sinks.publish_table(star.surrogate_key(keys, id_name, F.col(key)), target)
        return readers.read_table(spark, target)
    stored = readers.read_table(spark, target)
    new = runtime.cut_lineage(keys.join(stored, key, "left_anti"))
    if not new.isEmpty():
        last = stored.agg(F.coalesce(F.max(id_name), F.lit(0))).first()[0]
        numbered = star.surrogate_key(new, id_name, F.col(key)).withColumn(id_name, F.col(id_name) + last)
        sinks.append_rows(numbered.select(*stored.columns), target)
    return readers.read_table(spark, target)


@runtime.temporary_tables()
def update(spark: SparkSession, staged_history: DataFrame, staged_live: DataFrame, revisions: DataFrame,
           store: RegionDayStore, full_refresh: bool = False) -> None:
    """Apply deliveries of the three sources to the stored region-days.

    Deliveries may be empty, cut, reordered or repeated; what was applied before is skipped.
    ``full_refresh`` builds every table from the given rows alone.
    """
    refresh_history(spark, staged_history, store, full_refresh)
    incremental.refresh_live_daily(spark, staged_live, store.live, full_refresh)
    revisions = runtime.cut_lineage(
        _unapplied(incremental.with_month(revisions, "day"), store.applied_revisions, full_refresh))
    if not revisions.isEmpty():
        incremental.note_changes(revisions, store.changes)
    months, last = incremental.open_changes(spark, store.changes, store.handled)
    live_months, last_live = incremental.open_changes(spark, store.live.changes, store.handled_live)
    months = sorted({*months, *live_months})
    if months or full_refresh:
        _refresh_months(spark, revisions, store, None if full_refresh else months, full_refresh)
    deliveries.note(revisions, store.applied_revisions, MONTH, replace=full_refresh)
    incremental.close_changes(spark, store.handled, last)
    incremental.close_changes(spark, store.handled_live, last_live)


def _refresh_months(spark: SparkSession, revisions: DataFrame, store: RegionDayStore, months: list[dt.date] | None,
                    full_refresh: bool) -> None:
    """Rank what is known of the region-days of some months and upsert the winners."""
    history_daily = (incremental.in_months(readers.read_table(spark, store.history_daily), months)
                     if sinks.table_exists(spark, store.history_daily) else None)
    versions = candidates(history_daily, incremental.read_live_daily(spark, store.live, months), revisions)
    best = runtime.cut_lineage(with_energy(incremental.best_version(versions, KEYS, precedence())))
    for target, key, id_name in ((store.dim_time, "date", "time_id"),
                                 (store.dim_geography, "region_code", "geography_id")):
        dimension = extend_dimension(spark, best, target, key, id_name, full_refresh)
        best = best.join(star.broadcast_if_small(dimension, store=False), key)
    best = incremental.with_month(best, "date")
    if full_refresh or not sinks.table_exists(spark, store.fact):
        sinks.publish_table(best, store.fact, [MONTH])
        return
    stored = incremental.in_months(readers.read_table(spark, store.fact), months)
    stored = sinks.append_new_columns(stored, best.limit(0))
    both = sinks.append_new_columns(stored.withColumn("incoming", F.lit(0)), best.withColumn("incoming", F.lit(1)))
    winners = incremental.best_version(both, KEYS, [*precedence(), F.col("incoming").desc()])
    changed = winners.where("incoming = 1").select(*stored.columns).subtract(stored)
    sinks.upsert(spark, changed, store.fact, KEYS, MONTH)


def read_region_days(spark: SparkSession, store: RegionDayStore) -> DataFrame:
    """The stored region-days."""
    return readers.read_table(spark, store.fact).select(*FACT_COLUMNS)
