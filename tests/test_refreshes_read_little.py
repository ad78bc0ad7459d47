"""Backfills and live refreshes read only the months they touch. All rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gridmart import runtime, schema
from gridmart.operators import cleaning, incremental
from gridmart.plans import warehouse
from gridmart.sources import readers


def write_history(spark, folder, rows):
    columns = dict(schema.HISTORY_COLUMNS)
    table = spark.createDataFrame([(dt.datetime(*t), code, mw, solar) for t, code, mw, solar in rows],
                                  "ts timestamp_ntz, region_code string, consumption long, solar long")
    table = table.select("*", *[F.lit(None).cast(t).alias(c) for c, t in columns.items() if c not in table.columns])
    table.write.mode("overwrite").parquet(os.path.join(folder, "power_history.parquet"))


def load_factors(spark, target):
    rows = readers.read_table(spark, target).select("day", "region_code", "load_factor_solar").orderBy("day").collect()
    return {(r.day.month, r.region_code): r.load_factor_solar for r in rows}


JANUARY = [((2024, 1, 5, 12), "11", 900, 50), ((2024, 1, 5, 12), "94", 90, 5)]
FEBRUARY = [((2024, 2, 5, 12), "11", 900, 0)]
MARCH = [((2024, 3, 5, 12), "11", 900, 100)]


def test_backfill_reads_its_months_and_names_those_that_a_new_peak_makes_stale(spark, tmp_path):
    folder, target = str(tmp_path), os.path.join(runtime.new_run_dir(spark, "test"), "daily")
    write_history(spark, folder, JANUARY + FEBRUARY + MARCH)
    warehouse.build_daily_table(spark, folder, target)
    assert load_factors(spark, target) == {(1, "11"): 50, (1, "94"): 100, (2, "11"): 0, (3, "11"): 100}

    write_history(spark, folder, MARCH + [((2024, 3, 6, 12), "11", 900, 200)])  # older readings are out of reach
    warehouse.backfill_daily(spark, folder, target, "2024-03", "2024-03")
    assert warehouse.stale_months(spark, target) == [dt.date(2024, 1, 1)]
    found = load_factors(spark, target)
    assert (found[1, "11"], found[1, "94"], found[3, "11"]) == (50, 100, 100)

    write_history(spark, folder, JANUARY)
    assert warehouse.backfill_stale(spark, folder, target) == [dt.date(2024, 1, 1)]
    assert load_factors(spark, target)[1, "11"] == 25 and warehouse.stale_months(spark, target) == []


def test_live_refresh_of_the_fact_reads_only_changed_months(spark):
    def deliver(snapshot, day, consumption):
        row = {"snapshot_id": snapshot, "published_at": dt.datetime(2025, 1, 2, snapshot, tzinfo=dt.timezone.utc),
               "ts": dt.datetime(2024, *day), "region_code": "11", "consumption": consumption}
        raw = spark.createDataFrame([tuple(row.get(f.name) for f in readers.live_schema())], readers.live_schema())
        incremental.refresh_live_daily(spark, cleaning.stage_live(raw), store)
        return incremental.refresh_fact_from_live(spark, store, target)

    root = runtime.new_run_dir(spark, "test")
    store, target = incremental.LiveStore(os.path.join(root, "live")), os.path.join(root, "fact")
    assert deliver(1, (11, 5), 1000) == [dt.date(2024, 11, 1)]
    for table in (store.readings, store.daily, target):
        month = os.path.join(table, "month=2024-11-01")
        for name in os.listdir(month):
            if name.endswith(".parquet"):
                os.rename(os.path.join(month, name), os.path.join(month, f"_{name}"))
                with open(os.path.join(month, name), "wb") as unreadable:
                    unreadable.write(b"no parquet")
    assert deliver(2, (12, 30), 2000) == [dt.date(2024, 12, 1)]
    assert incremental.refresh_fact_from_live(spark, store, target) == []
    december = incremental.in_months(readers.read_table(spark, target), [dt.date(2024, 12, 1)])
    assert [r.consumption_gwh for r in december.collect()] == [2.0]
