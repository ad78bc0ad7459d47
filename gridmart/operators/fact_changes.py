"""Which region-days of the current fact each day's deliveries changed, and how.

Live snapshots and revisions arrive by UTC calendar day. One call takes any number of such days: what was
known of a region-day at the end of each is a running sum of the changes of its live readings beside the
best revision so far, so all days are worked out in one pass, not day by day. Days delivered before are
skipped. History stands in the fact from the start and outranks every later version.

Results are staged as a whole and then copied into the stored tables. A run cut short while copying is
finished by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart import runtime, schema
from gridmart.functions import expressions as X
from gridmart.operators import cleaning, daily, incremental, region_days
from gridmart.sources import readers, sinks

MONTH = incremental.MONTH
KEYS = ("date", "region_code")
MEASURES = daily.DAILY_SUMS
COLUMNS = ("delivery_day", "date", "region_code", "change", "old_status", "status", "old_source", "source",
           "old_consumption_gwh", "consumption_gwh")
_KEPT = ("readings", "revisions", "fact", "changes")


class ChangeStore:
    """Folders under one root: the latest live readings, the best revisions, the fact, its changes, and logs."""

    def __init__(self, root: str):
        self.root = root
        self.staged = os.path.join(root, "staged_batches")
        self.applied = os.path.join(root, "applied_batches")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)


def load_history(spark: SparkSession, staged_history: DataFrame, store: ChangeStore) -> None:
    """Begin a store with the region-days of history; they are not reported as changes."""
    days = daily.build_daily(cleaning.zero_filled_readings(staged_history), ratios=())
    order = [F.col("nature").asc_nulls_last(), F.col("region").asc_nulls_last()]
    days = incremental.best_version(days, ["day", "region_code"], order).select(
        F.col("day").alias("date"), "region_code", F.lit(schema.HISTORY_STATUS).alias("status"),
        F.lit(region_days.HISTORY).alias("source"), F.lit(None).cast("bigint").alias("revision_id"), *MEASURES)
    sinks.publish_table(incremental.with_month(region_days.with_energy(days), "date"), store.table("fact"), [MONTH])


def _version(priority: Column, updated_at: Column, source: str, revision_id: Column, status: Column,
             sums: list[Column]) -> Column:
    """A version of a region-day whose order is its precedence."""
    return F.struct(priority.alias("priority"), updated_at.alias("updated_at"),
                    F.lit(int(source == region_days.REVISION)).alias("is_revision"), revision_id.alias("revision_id"),
                    status.alias("status"), F.lit(source).alias("source"),
                    *[s.alias(c) for s, c in zip(sums, MEASURES)])


def daily_versions(live: DataFrame, revisions: DataFrame) -> DataFrame:
    """``(date, region_code, delivery_day, version, before)``: each region-day's best version after each delivery.

    ``live`` holds readings by delivery day and ``revisions`` versions by delivery day; rows without a delivery
    day are what was known before. ``before`` is the version after the delivery before.
    """
    in_turn = Window.partitionBy("region_code", "ts").orderBy("delivery_day")
    change = {c: F.col(c) - F.coalesce(F.lag(c).over(in_turn), F.lit(0)) for c in MEASURES}
    live = live.withColumns(change).groupBy(X.day_of("ts").alias("date"), "region_code", "delivery_day").agg(
        *[F.sum(c).alias(c) for c in MEASURES], F.max("loaded_at").alias("loaded_at"))
    best = revisions.groupBy(F.col("day").alias("date"), "region_code", "delivery_day").agg(F.max(_version(
        X.status_priority("status"), F.col("updated_at"), region_days.REVISION, F.col("revision_id"), F.col("status"),
        [F.col(c) for c in MEASURES])).alias("revision"))
    events = live.unionByName(best, allowMissingColumns=True).groupBy(*KEYS, "delivery_day").agg(
        *[F.sum(c).alias(c) for c in MEASURES], F.max("loaded_at").alias("loaded_at"), F.max("revision").alias("revision"))
    so_far = Window.partitionBy(*KEYS).orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, 0)
    updated_at = F.max("loaded_at").over(so_far)
    live_version = F.when(updated_at.isNotNull(), _version(
        X.status_priority(F.lit(schema.LIVE_STATUS)), updated_at, region_days.LIVE, F.lit(None).cast("bigint"),
        F.lit(schema.LIVE_STATUS), [F.sum(c).over(so_far) for c in MEASURES]))
    known = events.select(*KEYS, "delivery_day", live_version.alias("live"), F.max("revision").over(so_far).alias("revision"))
    best_known = known.select(*KEYS, "delivery_day", F.array_max(F.array_compact(F.array("live", "revision"))).alias("version"))
    return best_known.withColumn("before", F.lag("version").over(Window.partitionBy(*KEYS).orderBy("delivery_day")))


def _as_facts(versions: DataFrame, column: str) -> DataFrame:
    return region_days.with_energy(versions.select(
        *KEYS, "delivery_day", f"{column}.status", f"{column}.source", f"{column}.revision_id",
        *[f"{column}.{c}" for c in MEASURES]))


def changed_facts(versions: DataFrame) -> DataFrame:
    """The fact rows that differ from those after the delivery before, with what they were."""
    said = [c for c in region_days.FACT_COLUMNS if c not in (*KEYS, "time_id", "geography_id")]
    now = _as_facts(versions.where("delivery_day is not null and version is distinct from before"), "version")
    old = _as_facts(versions.where("delivery_day is not null and version is distinct from before and before is not null"),
                    "before").select(*KEYS, "delivery_day", F.struct(*said).alias("old"))
    both = now.join(old, [*KEYS, "delivery_day"], "left").where(~F.struct(*said).eqNullSafe(F.col("old")))
    return both.select("delivery_day", *KEYS, F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"),
                       F.col("old.status").alias("old_status"), "status", F.col("old.source").alias("old_source"), "source",
                       F.col("old.consumption_gwh").alias("old_consumption_gwh"), "consumption_gwh")


@runtime.temporary_tables()
def publish_changes(spark: SparkSession, staged_live: DataFrame, revisions: DataFrame, store: ChangeStore) -> bool:
    """Apply the delivery days not applied yet; False if there are none.

    Reads and rewrites only months that they touch. Rows may repeat and come in any order within a day.
    """
    _finish_batches(spark, store)
    live = staged_live.select("region_code", "ts", "loaded_at", "snapshot_id", F.to_date("loaded_at").alias("delivery_day"),
                              *MEASURES)
    revisions = cleaning.zero_fill(revisions.where("region_code is not null"), MEASURES).select(
        "day", "region_code", "status", "updated_at", "revision_id", F.to_date("updated_at").alias("delivery_day"), *MEASURES)
    if sinks.table_exists(spark, store.applied):
        applied = readers.read_table(spark, store.applied)
        live, revisions = (incremental.newer_than(t, applied, "delivery_day") for t in (live, revisions))
    newest = F.max_by(F.struct("loaded_at", "snapshot_id", *MEASURES), F.struct("loaded_at", "snapshot_id", *MEASURES))
    live = runtime.cut_lineage(incremental.with_month(
        live.groupBy("region_code", "ts", "delivery_day").agg(newest.alias("r")).select(
            "region_code", "ts", "delivery_day", "r.*"), "ts"))
    revisions = runtime.cut_lineage(incremental.with_month(revisions, "day"))
    touched = live.select(MONTH, "delivery_day").unionByName(revisions.select(MONTH, "delivery_day"))
    months = touched.groupBy(MONTH).agg(F.max("delivery_day").alias("last")).collect()  # at most one row a month
    if not months:
        return False

    def with_stored(new: DataFrame, name: str) -> DataFrame:
        if not sinks.table_exists(spark, store.table(name)):
            return new
        stored = incremental.in_months(readers.read_table(spark, store.table(name)), sorted(r[MONTH] for r in months))
        return stored.withColumn("delivery_day", F.lit(None).cast("date")).unionByName(new)

    live, revisions = with_stored(live, "readings"), with_stored(revisions, "revisions")
    fact = incremental.in_months(readers.read_table(spark, store.table("fact")), sorted(r[MONTH] for r in months))
    settled = fact.where(F.col("source") == region_days.HISTORY)
    versions = runtime.cut_lineage(daily_versions(live, revisions).join(settled.select(*KEYS), list(KEYS), "left_anti"))
    latest_day = [F.col("delivery_day").desc_nulls_last()]
    best_revision = [X.status_priority("status").desc(), F.col("updated_at").desc(), F.col("revision_id").desc()]
    facts = _as_facts(incremental.best_version(versions, KEYS, latest_day), "version").drop("delivery_day")
    results = {
        "readings": incremental.best_version(live, ["region_code", "ts"], latest_day).drop("delivery_day"),
        "revisions": incremental.best_version(revisions, ["day", "region_code"], best_revision).drop("delivery_day"),
        "fact": settled.unionByName(incremental.with_month(facts, "date")),
        "changes": changed_facts(versions),
    }
    folder = runtime.new_run_dir(spark, "fact_changes")
    last = max(r["last"] for r in months)
    for name, rows in results.items():
        if name == "changes":
            rows = rows.withColumn("up_to", F.lit(last))
        sinks.publish_table(rows, os.path.join(folder, name))
    sinks.append_rows(spark.createDataFrame([(last, folder)], "delivery_day date, folder string"), store.staged)
    _finish_batches(spark, store)
    return True


def _finish_batches(spark: SparkSession, store: ChangeStore) -> None:
    """Copy staged results that no finished run has copied yet; doing so again changes nothing."""
    if not sinks.table_exists(spark, store.staged):
        return
    waiting = readers.read_table(spark, store.staged)
    if sinks.table_exists(spark, store.applied):
        waiting = incremental.newer_than(waiting, readers.read_table(spark, store.applied), "delivery_day")
    for batch in waiting.orderBy("delivery_day").collect():  # one, unless a run was cut short
        for name in _KEPT:
            key = "up_to" if name == "changes" else MONTH
            rows = readers.read_table(spark, os.path.join(batch.folder, name))
            write = sinks.overwrite_partitions if sinks.table_exists(spark, store.table(name)) else sinks.publish_table
            write(rows, store.table(name), [key])
        sinks.append_rows(spark.createDataFrame([(batch.delivery_day,)], "delivery_day date"), store.applied)


def read_changes(spark: SparkSession, store: ChangeStore) -> DataFrame:
    """Every change published so far; none before the first delivery."""
    if not sinks.table_exists(spark, store.table("changes")):
        return spark.createDataFrame([], "delivery_day date, date date, region_code string, change string, old_status string, "
                                         "status string, old_source string, source string, old_consumption_gwh double, "
                                         "consumption_gwh double")
    return readers.read_table(spark, store.table("changes")).select(*COLUMNS)
