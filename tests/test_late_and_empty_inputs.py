"""Second runs, split and late deliveries, and inputs that are clean or empty. All rows are made up."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridmart import runtime, schema
from gridmart.operators import cleaning, incremental, quality, reports, runs
from gridmart.plans import jobs, warehouse
from gridmart.sources import readers, sinks
from gridmart.streaming import live

UTC = dt.timezone.utc


def feed_row(snapshot, published, ts, region="11", consumption=100):
    row = dict.fromkeys([c for c, _ in schema.LIVE_COLUMNS])
    return row | {"snapshot_id": snapshot, "published_at": published, "ts": ts, "region_code": region,
                  "region": f"Region {region}", "consumption": consumption}


def feed(spark, rows):
    wanted = readers.live_schema()
    return spark.createDataFrame([tuple(r[f.name] for f in wanted) for r in rows], wanted)


def snapshots():
    """Three snapshots of forty readings each; later ones revise half of the earlier ones."""
    start = dt.datetime(2024, 12, 30)
    return [feed_row(s, dt.datetime(2025, 1, 2, s, tzinfo=UTC), start + dt.timedelta(hours=20 * s + i),
                     ("11", "94")[i % 2], 100 * s + i) for s in (1, 2, 3) for i in range(40)]


def tables(spark, store):
    return (sorted(incremental.read_live_daily(spark, store).collect()),
            sorted(incremental.read_latest_readings(spark, store).collect()))


def test_a_snapshot_cut_anywhere_equals_one_delivery(spark):
    rows = snapshots()
    one = incremental.LiveStore(runtime.new_run_dir(spark, "test"))
    incremental.refresh_live_daily(spark, cleaning.stage_live(feed(spark, rows)), one)
    parts = incremental.LiveStore(runtime.new_run_dir(spark, "test"))
    for part in (rows[70:], rows[:13], rows[13:70], rows[5:50]):
        incremental.refresh_live_daily(spark, cleaning.stage_live(feed(spark, part)), parts)
    assert tables(spark, parts) == tables(spark, one)
    log = incremental.LiveStore(parts.root)
    log.applied = os.path.join(parts.root, "log_never_written")  # as after a crash before the log
    assert incremental.refresh_live_daily(spark, cleaning.stage_live(feed(spark, rows)), log)
    assert tables(spark, parts) == tables(spark, one)
    assert incremental.refresh_live_daily(spark, cleaning.stage_live(feed(spark, rows)), log) is False


def test_equal_sized_parts_with_every_row_twice_are_all_applied(spark):
    rows = snapshots()[:40]
    store = incremental.LiveStore(runtime.new_run_dir(spark, "test"))
    for part in (rows[:20], rows[20:]):
        assert incremental.refresh_live_daily(spark, cleaning.stage_live(feed(spark, part + part)), store)
    assert incremental.read_latest_readings(spark, store).count() == 40
    assert incremental.refresh_live_daily(spark, cleaning.stage_live(feed(spark, rows[:20] * 2)), store) is False


def test_new_feed_columns_reach_the_stored_readings(spark):
    rows = snapshots()
    store = incremental.LiveStore(runtime.new_run_dir(spark, "test"))
    for part, extra in ((rows[:40], None), (rows[40:80], "new"), (rows[80:], None)):
        raw = feed(spark, part)
        raw = raw.withColumn("battery", F.lit(extra)) if extra else raw
        incremental.refresh_live_daily(spark, cleaning.stage_live(raw, keep_new=True), store)
    found = incremental.read_latest_readings(spark, store, keep_new=True)
    assert found.columns == [*incremental.LATEST_READING_COLUMNS, "battery"]
    assert {(r.snapshot_id, r.battery) for r in found.collect()} == {(1, None), (2, "new"), (3, None)}
    assert incremental.read_latest_readings(spark, store).columns == list(incremental.LATEST_READING_COLUMNS)


def test_current_fact_takes_late_snapshots_and_rewrites_nothing_twice(spark):
    rows = snapshots()
    store = incremental.LiveStore(runtime.new_run_dir(spark, "test"))
    target = os.path.join(runtime.new_run_dir(spark, "test"), "fact")
    history = incremental.daily_from_readings(incremental.no_readings(spark)).withColumn("nature", F.lit("n"))
    old = history.limit(0).unionByName(spark.createDataFrame(
        [(dt.date(2024, 11, 5), "11", "Region 11", "n")], "day date, region_code string, region string, nature string"),
        allowMissingColumns=True)
    for part in (rows[80:], rows[:40], rows[40:80]):
        incremental.refresh_live_daily(spark, cleaning.stage_live(feed(spark, part)), store)
        incremental.refresh_current_fact(spark, old, incremental.read_live_daily(spark, store), target)
    fact = incremental.read_current_fact(spark, target)
    want = {(r.day, r.region_code): r.consumption / 1000 for r in incremental.read_live_daily(spark, store).collect()}
    got = {(r.date, r.region_code): r.consumption_gwh for r in fact.collect() if r.status == schema.LIVE_STATUS}
    assert got == pytest.approx(want, abs=0.0051) and fact.count() == len(want) + 1
    files = sorted(fact.inputFiles())
    incremental.refresh_current_fact(spark, old, incremental.read_live_daily(spark, store), target)
    assert sorted(incremental.read_current_fact(spark, target).inputFiles()) == files


def write_feed(spark, rows, path):
    feed(spark, rows).coalesce(1).write.parquet(path)


def test_streamed_totals_drop_only_what_is_too_late(spark):
    at = lambda day, hour: dt.datetime(2024, 12, day, hour)
    published = dt.datetime(2024, 12, 25, tzinfo=UTC)
    folder = runtime.new_run_dir(spark, "feed")
    target, checkpoint = f"{folder}-totals", f"{folder}-checkpoint"
    deliveries = [[feed_row(1, published, at(20, 6)), feed_row(1, published, at(20, 7))],
                  [feed_row(2, published, at(19, 7), consumption=5), feed_row(2, published, at(12, 7), consumption=7)],
                  [feed_row(3, published, at(20, 6), consumption=1)]]
    for n, rows in enumerate(deliveries):
        write_feed(spark, rows, os.path.join(folder, f"delivery={n}"))
        live.stream_daily_totals(spark, os.path.join(folder, "delivery=*"), target, checkpoint).awaitTermination()
    found = {r.day.day: (r.readings, r.consumption) for r in live.read_daily_totals(spark, target).collect()}
    assert found == {20: (2, 101), 19: (1, 5)}


def test_feed_may_be_a_folder_of_part_files_or_empty(spark):
    for rows, days in ((snapshots(), 10), ([], 0)):
        folder = runtime.new_run_dir(spark, "data")
        feed(spark, rows).repartition(3).write.parquet(os.path.join(folder, "power_live.parquet"))
        daily = jobs.run_refresh_live_daily(spark, folder)
        assert sorted(jobs.run_stream_current_fact(spark, folder).collect()) == sorted(daily.collect())
        assert daily.count() >= days
        assert jobs.run_stream_daily_totals(spark, folder).columns == list(live.DAY_TOTALS_COLUMNS)
        assert jobs.run_latest_live_readings(spark, folder).count() == len({(r["ts"], r["region_code"]) for r in rows})


def test_clean_tables_have_no_failures(spark):
    table = spark.createDataFrame([(1, "a")], "id long, name string")
    checks = {"t": ("id", "name")}
    folder = runtime.new_run_dir(spark, "failures")
    stored = sinks.store_failures(quality.not_null_violations({"t": table}, checks), folder)
    assert stored.count() == 0
    assert {r.failures for r in quality.failure_counts(stored, checks).collect()} == {0}


def test_no_run_gives_no_rows(spark):
    rows = [("a", dt.datetime(2024, 1, 1, h), 10 - h) for h in range(5)]
    falling = spark.createDataFrame(rows, "region string, ts timestamp_ntz, consumption long")
    assert runs.longest_rising_runs(falling).count() == 0
    assert runs.longest_rising_runs(falling, with_ties=True).count() == 0


def test_backfill_empties_months_without_readings(spark, data_root, tmp_path):
    source = pq.read_table(os.path.join(data_root, "sf0.001", "power_history.parquet"))
    folder, target = str(tmp_path), os.path.join(runtime.new_run_dir(spark, "test"), "daily")
    pq.write_table(source, os.path.join(folder, "power_history.parquet"))
    warehouse.build_daily_table(spark, folder, target)
    gone = pa.compute.and_(pa.compute.equal(pa.compute.year(source["ts"]), 2024),
                           pa.compute.equal(pa.compute.month(source["ts"]), 3))
    pq.write_table(source.filter(pa.compute.invert(gone)), os.path.join(folder, "power_history.parquet"))
    before = readers.read_table(spark, target).count()
    lost = readers.read_table(spark, target).where("month = '2024-03-01'").count()
    warehouse.backfill_daily(spark, folder, target, "2024-01", "2024-06")
    after = readers.read_table(spark, target)
    assert lost and after.where("month = '2024-03-01'").count() == 0 and after.count() == before - lost


def test_degree_days_divide_only_measured_days(spark):
    readings = spark.createDataFrame([("11", dt.datetime(2024, 1, d, 5), 1000) for d in (1, 2, 3)],
                                     "region_code string, ts timestamp_ntz, consumption long")
    weather = spark.createDataFrame([(dt.date(2024, 1, 1), "11", 8.0)], "day date, region_code string, tmean double")
    row = reports.heating_degree_days_monthly(readings, weather).first()
    assert (row.consumption_gwh, row.heating_degree_days) == (3.0, 10.0)
    assert row.gwh_per_degree_day == pytest.approx(0.1)
