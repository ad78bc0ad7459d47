"""Versioned data: live snapshots, status precedence and keyed upserts into stored tables.

A region-day can be published several times: live (``temps_reel``), consolidated
(``consolidee``) and definitive (``definitive``). A higher status always wins, then the
later update. The live feed repeats readings across overlapping snapshots; only the
latest version of each reading counts.

Stored tables are Parquet folders partitioned by month. Each refresh reads only the
months its batch touches, merges in DataFrame code, stages the merged rows and
overwrites exactly those months (``sinks.merge_into_partitions``). Readings are
upserted before daily totals are recomputed from them, so an afternoon batch never
erases the morning's readings of the same day.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart import runtime, schema
from gridmart.functions import expressions as X
from gridmart.operators import analyses, cleaning
from gridmart.sources import deliveries, readers, sinks

LIVE_MEASURES = ("consumption", "thermal", "nuclear", "wind", "solar", "hydro", "pumping", "bio", "exchanges")

LATEST_READING_COLUMNS = (
    "region_code", "ts", "region", "snapshot_id", "published_at", "first_published_at", "versions",
) + LIVE_MEASURES

LIVE_DAILY_COLUMNS = (
    "day", "region_code", "region", "status", "consumption", "thermal", "nuclear", "solar", "hydro", "bio",
    "wind", "pumping", "exchanges", *schema.COVERAGE_COLUMNS, "updated_at",
)

CURRENT_FACT_COLUMNS = (
    "date", "region_code", "region", "status", "consumption_gwh", "production_gwh", "coverage", "thermal_gwh",
    "nuclear_gwh", "solar_gwh", "hydro_gwh", "bio_gwh", "wind_gwh", "pumping_gwh", "exchanges_gwh",
    "renewable_gwh", *schema.COVERAGE_COLUMNS, "updated_at",
)

REVISION_OUTPUT_COLUMNS = (
    "day", "region_code", "revision_id", "region", "status", "priority", "consumption", "thermal", "nuclear",
    "wind", "solar", "hydro", "pumping", "bio", "exchanges", "updated_at",
)

MONTH = analyses.MONTH


# Generic precedence ---------------------------------------------------------------------

def best_version(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.

    The filter on ``row_number() == 1`` is planned as a per-key group limit, and each
    key (a region-day or a reading) holds only a handful of versions.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def union_versions(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two versions of a keyed table by column name; new columns are NULL elsewhere."""
    return a.unionByName(b, allowMissingColumns=True)


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``status_priority(status)`` callable from Spark SQL, as a SQL function."""
    cases = " ".join(f"WHEN '{name}' THEN {rank}" for name, rank in schema.STATUS_PRIORITY)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION status_priority(status STRING) RETURNS INT "
              f"RETURN CASE status {cases} ELSE 0 END")


def merge_by_status(a: DataFrame, b: DataFrame, keys: Sequence[str],
                    order: Sequence[Column] | None = None) -> DataFrame:
    """Union two versions of a keyed table and keep, per key, the highest status, then the
    latest update (``order`` overrides the precedence)."""
    order = order or [F.col("priority").desc(), F.col("updated_at").desc()]
    return best_version(union_versions(a, b), keys, order)


def newer_than(batch: DataFrame, target: DataFrame, col: str) -> DataFrame:
    """Rows of ``batch`` strictly later than the target's latest ``col``; all rows when the
    target is empty (a missing mark lets everything through). The mark is one scalar."""
    mark = target.agg(F.max(col)).first()[0]
    return batch if mark is None else batch.where(F.col(col) > F.lit(mark))


def with_month(df: DataFrame, day_col: str) -> DataFrame:
    return df.withColumn(MONTH, F.trunc(F.col(day_col), "month"))


# Changed months -------------------------------------------------------------------------

def note_changes(rows: DataFrame, log: str) -> None:
    """Append the months of ``rows`` to the log of changed months, under the next number."""
    spark = rows.sparkSession
    last = readers.read_table(spark, log).agg(F.max("change")).first()[0] if sinks.table_exists(spark, log) else None
    sinks.append_rows(rows.select(MONTH).distinct().withColumn("change", F.lit((last or 0) + 1).cast("bigint")), log)


def open_changes(spark: SparkSession, log: str, handled: str) -> tuple[list[dt.date], int | None]:
    """The months noted in ``log`` since the last change in ``handled``, and the number of the latest."""
    if not sinks.table_exists(spark, log):
        return [], None
    changes = readers.read_table(spark, log)
    if sinks.table_exists(spark, handled):
        changes = newer_than(changes, readers.read_table(spark, handled), "change")
    found = changes.groupBy(MONTH).agg(F.max("change").alias("change")).collect()  # at most one row a month
    return sorted(r[MONTH] for r in found), max((r["change"] for r in found), default=None)


def close_changes(spark: SparkSession, handled: str, last: int | None) -> None:
    """Note that all changes up to ``last`` were worked off."""
    if last is not None:
        sinks.append_rows(spark.createDataFrame([(last,)], "change bigint"), handled)


def in_months(table: DataFrame, months: Sequence[dt.date] | None) -> DataFrame:
    """Rows of a stored table in the given months, whose folders alone are read; None means all."""
    return table if months is None else table.where(F.col(MONTH).isin(list(months)) if months else F.lit(False))


# Live readings --------------------------------------------------------------------------

def _reading_struct(df: DataFrame) -> Column:
    new = [c for c in df.columns if c not in cleaning.STAGED_LIVE_COLUMNS]
    return F.struct(*[F.col(c) for c in ("region", "snapshot_id", "loaded_at", *LIVE_MEASURES,
                                          *schema.COVERAGE_COLUMNS, *new)])


def latest_readings(staged_live: DataFrame) -> DataFrame:
    """The latest version of each reading (latest load time, then larger snapshot id), with
    how many versions arrived and when the first one was published.

    A hash aggregate with ``max_by``: partial results are combined before the shuffle,
    so a reading repeated across many snapshots costs one row per task. ``seen`` lists the
    versions (snapshot and content hash, with the number of equal rows), so that merging
    can tell a version delivered again from a new one.
    """
    version = F.struct("snapshot_id", F.xxhash64(*sorted(staged_live.columns)).alias("content"))
    g = staged_live.groupBy("region_code", "ts").agg(
        F.max_by(_reading_struct(staged_live), F.struct("loaded_at", "snapshot_id")).alias("r"),
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_published_at"),
        F.collect_list(version).alias("arrived"),
    )
    seen = F.transform(F.array_distinct("arrived"), lambda v: F.struct(
        v["snapshot_id"].alias("snapshot_id"), v["content"].alias("content"),
        F.size(F.filter("arrived", lambda w: w == v)).alias("rows")))
    return g.select("region_code", "ts", "r.*", "versions", "first_published_at", seen.alias("seen"))


def merge_readings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Combine stored and incoming latest-reading rows: the latest version wins, the first
    publication time is the earliest, and a version delivered again counts once.

    Merging the same rows again changes nothing, and neither does the way snapshots are cut
    into deliveries (only equal rows of one snapshot in two deliveries count as one).
    """
    both = stored.unionByName(incoming, allowMissingColumns=True)
    cols = [c for c in both.columns
            if c not in ("region_code", "ts", "versions", "first_published_at", "seen", MONTH)]
    g = both.groupBy("region_code", "ts").agg(
        F.max_by(F.struct(*cols), F.struct("loaded_at", "snapshot_id")).alias("r"),
        F.min("first_published_at").alias("first_published_at"),
        F.array_distinct(F.flatten(F.collect_list("seen"))).alias("all_seen"),
    )
    seen = F.filter("all_seen", lambda v: ~F.exists("all_seen", lambda w: (
        (w["snapshot_id"] == v["snapshot_id"]) & (w["content"] == v["content"]) & (w["rows"] > v["rows"]))))
    g = g.withColumn("seen", seen)
    versions = F.aggregate("seen", F.lit(0).cast("bigint"), lambda total, v: total + v["rows"])
    return with_month(g.select("region_code", "ts", "r.*", versions.alias("versions"), "first_published_at", "seen"),
                      "ts")


def daily_from_readings(readings: DataFrame, status: str = schema.LIVE_STATUS) -> DataFrame:
    """Daily live totals per region code from latest readings: nine sums, coverage means
    over non-NULL values, the latest load time as update time."""
    g = readings.groupBy(X.day_of("ts").alias("day"), "region_code").agg(
        F.max("region").alias("region"),
        *[F.sum(c).cast("bigint").alias(c) for c in LIVE_MEASURES],
        *[F.avg(c).alias(c) for c in schema.COVERAGE_COLUMNS],
        F.max("loaded_at").alias("updated_at"),
    )
    return g.withColumn("status", F.lit(status)).select(*LIVE_DAILY_COLUMNS)


class LiveStore:
    """Folders of the live tables under one root: readings, daily totals, the log of applied snapshots and
    that of months they changed."""

    def __init__(self, root: str):
        self.root = root
        self.readings = os.path.join(root, "live_readings")
        self.daily = os.path.join(root, "live_daily")
        self.applied = os.path.join(root, "applied_deliveries")
        self.changes = os.path.join(root, "changed_months")


@runtime.temporary_tables()
def refresh_live_daily(spark: SparkSession, staged_live: DataFrame, store: LiveStore,
                       full_refresh: bool = False) -> bool:
    """Apply live snapshots: upsert their readings, then recompute the daily totals of the
    months they touch. Returns False when there was nothing to do.

    A snapshot may come in any number of parts and orders. Deliveries already applied are
    skipped by the log, which is written last: after a crash they are applied again, which
    changes nothing. ``full_refresh`` rebuilds every table from the given snapshots alone.
    """
    batch = runtime.cut_lineage(staged_live if full_refresh else deliveries.unapplied(staged_live, store.applied, "snapshot_id"))
    empty = batch.isEmpty()
    if empty and not full_refresh:
        return False
    incoming = with_month(latest_readings(batch), "ts")
    if full_refresh:
        sinks.publish_table(incoming, store.readings, [MONTH])
        touched = incoming if empty else readers.read_table(spark, store.readings)
        sinks.publish_table(with_month(daily_from_readings(touched), "day"), store.daily, [MONTH])
        note_changes(incoming, store.changes)
        deliveries.note(batch, store.applied, "snapshot_id", replace=True)
        return True
    with runtime.scratch_dir(spark, "live_readings_merge") as staging:
        sinks.merge_into_partitions(spark, incoming, store.readings, MONTH, merge_readings, staging=staging)
        days = with_month(daily_from_readings(spark.read.parquet(staging)), "day")
        if sinks.table_exists(spark, store.daily):
            sinks.overwrite_partitions(days, store.daily, [MONTH])
        else:
            sinks.publish_table(days, store.daily, [MONTH])
    note_changes(with_month(batch, "ts"), store.changes)
    deliveries.note(batch, store.applied, "snapshot_id")
    return True


def compact_changes(spark: SparkSession, log: str) -> None:
    """Reduce a log of changed months to one row a month: its latest change, which is all that readers ask for."""
    if sinks.table_exists(spark, log):
        latest = readers.read_table(spark, log).groupBy(MONTH).agg(F.max("change").alias("change"))
        sinks.publish_table(latest.coalesce(1), log)


def compact_logs(spark: SparkSession, store: LiveStore) -> None:
    """Shorten the logs of a live store, which grow with every refresh. Run it between refreshes."""
    deliveries.compact(spark, store.applied, "snapshot_id")
    compact_changes(spark, store.changes)


def no_readings(spark: SparkSession) -> DataFrame:
    """An empty table of latest readings."""
    return latest_readings(cleaning.stage_live(spark.createDataFrame([], readers.live_schema())))


def read_live_daily(spark: SparkSession, store: LiveStore, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Stored daily live totals, of the given months if any are named; no rows before the first snapshot."""
    if not sinks.table_exists(spark, store.daily):
        return daily_from_readings(no_readings(spark))
    return in_months(readers.read_table(spark, store.daily), months).select(*LIVE_DAILY_COLUMNS)


def read_latest_readings(spark: SparkSession, store: LiveStore, keep_new: bool = False) -> DataFrame:
    """Stored latest readings; no rows before the first snapshot. ``keep_new`` adds the columns that
    later snapshots brought, NULL on readings without them."""
    exists = sinks.table_exists(spark, store.readings)
    r = readers.read_table(spark, store.readings) if exists else no_readings(spark)
    known = {*no_readings(spark).columns, MONTH} if keep_new else r.columns
    return r.withColumnRenamed("loaded_at", "published_at").select(
        *LATEST_READING_COLUMNS, *[c for c in r.columns if c not in known])


# Current fact ---------------------------------------------------------------------------

def fact_candidates(history_daily: DataFrame, live_daily: DataFrame, run_time: dt.datetime) -> DataFrame:
    """History days stamped ``definitive`` at the run time, beside live days, with priority."""
    hist = history_daily.select(
        F.col("day").alias("date"), "region_code", "region", "nature",
        F.lit(schema.HISTORY_STATUS).alias("status"),
        *LIVE_MEASURES, *schema.COVERAGE_COLUMNS,
        F.lit(run_time).cast("timestamp").alias("updated_at"),
    )
    live = live_daily.select(
        F.col("day").alias("date"), "region_code", "region", F.lit(None).cast("string").alias("nature"),
        "status", *LIVE_MEASURES, *schema.COVERAGE_COLUMNS, "updated_at",
    )
    return hist.unionByName(live).withColumn("priority", X.status_priority("status"))


def fact_order() -> list[Column]:
    """Precedence of current-fact versions: status, update time, then nature and label."""
    return [F.col("priority").desc(), F.col("updated_at").desc(), F.col("nature").asc_nulls_last(),
            F.col("region").asc_nulls_last()]


def to_current_fact(best: DataFrame) -> DataFrame:
    """GWh figures of the winning daily rows: sums / 1000 rounded to 2 places; production
    without pumping; coverage from raw sums, NULL at zero consumption."""
    six = X.total_production(include_pumping=False)
    gwh = {f"{c}_gwh": X.to_gwh(c) for c in LIVE_MEASURES}
    gwh["production_gwh"] = X.to_gwh(six)
    gwh["renewable_gwh"] = X.to_gwh(X.renewable_production(include_pumping=False))
    gwh["coverage"] = F.when(F.col("consumption") != 0, X.rnd(X.safe_ratio(six, "consumption"), 2))
    return best.withColumns(gwh).select(*CURRENT_FACT_COLUMNS, "priority")


@runtime.temporary_tables()
def refresh_current_fact(spark: SparkSession, history_daily: DataFrame, live_daily: DataFrame, target: str,
                         run_time: dt.datetime | None = None, full_refresh: bool = False) -> None:
    """Upsert the current fact on (date, region_code): the best status wins, then the latest
    update; stored rows take part in the ranking, so a stored day is never downgraded.

    Rows that say what is stored already are left out, whatever their update time, so only
    months with a changed day are rewritten and unchanged history keeps its time stamp.
    ``history_daily`` may be the whole daily table or just the days rebuilt by a backfill.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    cands = fact_candidates(history_daily, live_daily, run_time)
    best = with_month(to_current_fact(best_version(cands, ["date", "region_code"], fact_order())), "date")
    if full_refresh or not sinks.table_exists(spark, target):
        sinks.publish_table(best, target, [MONTH])
        return
    best = runtime.cut_lineage(best)
    said = F.xxhash64(*[F.col(c) for c in CURRENT_FACT_COLUMNS if c != "updated_at"])
    stored = sinks.in_touched_partitions(readers.read_table(spark, target), best, MONTH).select("date", said.alias("said"))
    changed = best.withColumn("said", said).join(stored, ["date", "said"], "left_anti").drop("said")
    order = [F.col("priority").desc(), F.col("updated_at").desc(), F.col("incoming").desc()]

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        old, new = old.withColumn("incoming", F.lit(0)), new.withColumn("incoming", F.lit(1))
        return merge_by_status(new, old, ["date", "region_code"], order).drop("incoming")

    sinks.merge_into_partitions(spark, changed, target, MONTH, merge)


def refresh_fact_from_live(spark: SparkSession, store: LiveStore, target: str) -> list[dt.date]:
    """Bring the stored fact up to date with the live months changed since the last call; returns them.

    Only those months of the live totals and of the fact are read: days that history has settled stand in
    the fact itself and outrank live ones. The months are marked as done last, so a run cut short is repeated.
    """
    handled = f"{target.rstrip('/')}_handled"
    months, last = open_changes(spark, store.changes, handled)
    if months:
        live = read_live_daily(spark, store, months)
        no_history = live.limit(0).withColumn("nature", F.lit(None).cast("string"))
        refresh_current_fact(spark, no_history, live, target)
    close_changes(spark, handled, last)
    return months


def read_current_fact(spark: SparkSession, target: str) -> DataFrame:
    return readers.read_table(spark, target).select(*CURRENT_FACT_COLUMNS)


def status_distribution(fact: DataFrame) -> DataFrame:
    """Rows, first and last date per data status."""
    return fact.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


# Day revisions --------------------------------------------------------------------------

def revision_order() -> list[Column]:
    """Precedence of day revisions: status, update time, then the larger revision id."""
    return [F.col("priority").desc(), F.col("updated_at").desc(), F.col("revision_id").desc()]


def prepare_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions with a region code, exact copies removed, priority attached."""
    keyed = revisions.where(F.col("region_code").isNotNull()).dropDuplicates()
    return keyed.withColumn("priority", X.status_priority("status")).select(*REVISION_OUTPUT_COLUMNS)


def promote_status(revisions: DataFrame) -> DataFrame:
    """Per region-day, the version of highest status, then latest update, then largest id."""
    return best_version(prepare_revisions(revisions), ["day", "region_code"], revision_order())


def revision_timeline(revisions: DataFrame) -> DataFrame:
    """Which version of each region-day was current from when to when.

    A version becomes current when it is published, unless a version of higher status was published
    before; at one instant the highest status, then the largest revision id counts. ``valid_to`` is
    NULL for the version still current. Versions superseded at birth give no row.
    """
    keyed = revisions.where(F.col("region_code").isNotNull()).withColumn("priority", X.status_priority("status"))
    version = F.struct("priority", "revision_id", "status", "consumption")
    published = keyed.repartition("day", "region_code").groupBy(
        "day", "region_code", F.col("updated_at").alias("valid_from")).agg(F.max(version).alias("v"))
    in_time = Window.partitionBy("day", "region_code").orderBy("valid_from")
    current = published.withColumn("highest", F.max("v.priority").over(in_time)).where("v.priority = highest")
    return current.select(
        "day", "region_code", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "v.revision_id",
        "v.status", "v.priority", "v.consumption")


def apply_revisions(spark: SparkSession, revisions: DataFrame, target: str) -> None:
    """Upsert a batch of revisions into the stored region-day table; the ranking includes
    stored rows, so batch order and replays do not change the result."""
    best = with_month(promote_status(revisions), "day")
    sinks.merge_into_partitions(
        spark, best, target, MONTH,
        lambda stored, inc: best_version(stored.unionByName(inc), ["day", "region_code"], revision_order()),
    )


def read_revision_state(spark: SparkSession, target: str) -> DataFrame:
    return readers.read_table(spark, target).select(*REVISION_OUTPUT_COLUMNS)


def merge_live_with_revisions(live_daily: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per region-day, the best of the live total and the published revisions: highest
    status, latest update, a revision before a live figure, then the largest id."""
    live = live_daily.select(
        "day", "region_code", "status", X.status_priority("status").alias("priority"),
        F.lit("live").alias("source"), F.lit(None).cast("bigint").alias("revision_id"),
        "consumption", "exchanges", "updated_at",
    )
    rev = prepare_revisions(revisions).select(
        "day", "region_code", "status", "priority", F.lit("revision").alias("source"), "revision_id",
        "consumption", "exchanges", "updated_at",
    )
    order = [F.col("priority").desc(), F.col("updated_at").desc(),
             F.when(F.col("source") == "revision", 0).otherwise(1), F.col("revision_id").desc_nulls_last()]
    return best_version(live.unionByName(rev), ["day", "region_code"], order)


# Comparisons of live and history ------------------------------------------------------

def live_vs_history_daily(history: DataFrame, latest: DataFrame) -> DataFrame:
    """Live and history daily consumption for region-days present in both."""
    h = history.groupBy(X.day_of("ts").alias("day"), "region_code").agg(
        F.sum("consumption").alias("history_consumption"), F.count(F.lit(1)).alias("history_readings"))
    lv = latest.groupBy(X.day_of("ts").alias("day"), "region_code").agg(
        F.sum("consumption").alias("live_consumption"), F.count(F.lit(1)).alias("live_readings"))
    j = h.join(lv, ["day", "region_code"], "inner")
    diff = (F.col("live_consumption") - F.col("history_consumption")).cast("bigint")
    return j.select(
        "day", "region_code", F.col("history_consumption").cast("bigint").alias("history_consumption"),
        "history_readings", F.col("live_consumption").cast("bigint").alias("live_consumption"), "live_readings",
        diff.alias("difference"),
        F.when(F.col("history_consumption") != 0,
               diff.cast("double") / F.col("history_consumption").cast("double")).alias("relative_difference"),
    )


def live_revision_drift(staged_live: DataFrame) -> DataFrame:
    """Per region and day: how many readings were revised and by how much between their
    first and latest snapshot, and the longest publication delay."""
    order_key = F.struct("loaded_at", "snapshot_id")
    per_reading = staged_live.groupBy("region_code", "ts").agg(
        F.min_by("consumption", order_key).alias("first_c"),
        F.max_by("consumption", order_key).alias("latest_c"),
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_published_at"),
    )
    return per_reading.groupBy(X.day_of("ts").alias("day"), "region_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("revised"),
        F.sum("first_c").cast("bigint").alias("first_consumption"),
        F.sum("latest_c").cast("bigint").alias("latest_consumption"),
        F.max(F.abs(F.col("latest_c") - F.col("first_c"))).cast("bigint").alias("max_abs_change"),
        F.max(X.hours_between(X.wall_clock_as_utc("ts"), "first_published_at")).alias("max_delay_hours"),
    )
