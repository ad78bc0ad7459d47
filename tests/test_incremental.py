"""Incremental and streaming properties: split runs equal one run, replays change nothing,
statuses never go down, a stopped and restarted stream equals the batch result."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridmart import schema
from gridmart.operators import cleaning, incremental
from gridmart.plans import warehouse
from gridmart.sources import readers, sinks
from gridmart.streaming import live
from tests import compare


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd" if os.path.isdir(os.path.join(data_root, "odd")) else "sf0.001")


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="gridmart-test-")


def _raw_live(spark, data_dir):
    return readers.read_live(spark, readers.table_path(data_dir, schema.LIVE_TABLE))


def _same(a, b):
    assert compare.diff(compare.spark_rows(a), compare.spark_rows(b)) == ""


def test_live_daily_split_runs_and_replays_equal_one_run(spark, data_dir):
    staged = cleaning.stage_live(_raw_live(spark, data_dir))
    one = incremental.LiveStore(_scratch())
    incremental.refresh_live_daily(spark, staged, one)

    ids = sorted(r[0] for r in staged.select("snapshot_id").distinct().collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    split = incremental.LiveStore(_scratch())
    late_first = staged.where(F.col("snapshot_id") >= cut2)  # newest snapshots arrive first
    incremental.refresh_live_daily(spark, late_first, split)
    incremental.refresh_live_daily(spark, staged.where(F.col("snapshot_id") < cut1), split)
    incremental.refresh_live_daily(spark, staged.where(F.col("snapshot_id") < cut2), split)
    assert incremental.refresh_live_daily(spark, staged, split) is False  # everything already applied

    _same(incremental.read_live_daily(spark, split), incremental.read_live_daily(spark, one))
    _same(incremental.read_latest_readings(spark, split), incremental.read_latest_readings(spark, one))


def test_full_refresh_equals_incremental(spark, data_dir):
    staged = cleaning.stage_live(_raw_live(spark, data_dir))
    inc = incremental.LiveStore(_scratch())
    incremental.refresh_live_daily(spark, staged, inc)
    full = incremental.LiveStore(_scratch())
    incremental.refresh_live_daily(spark, staged, full, full_refresh=True)
    _same(incremental.read_live_daily(spark, full), incremental.read_live_daily(spark, inc))


def test_revisions_do_not_depend_on_batch_order_or_replays(spark, data_dir):
    revisions = readers.read_revisions(spark, readers.table_path(data_dir, schema.REVISIONS_TABLE))
    once = os.path.join(_scratch(), "state")
    incremental.apply_revisions(spark, revisions, once)
    shuffled = os.path.join(_scratch(), "state")
    parts = revisions.randomSplit([1.0, 1.0, 1.0], seed=3)
    for part in [parts[2], parts[0], parts[2], parts[1], parts[0]]:
        incremental.apply_revisions(spark, part, shuffled)
    _same(incremental.read_revision_state(spark, shuffled), incremental.read_revision_state(spark, once))


def test_a_lower_status_never_replaces_a_higher_one(spark):
    # Made-up region-day versions, arriving out of order.
    cols = ", ".join(f"{c} {t}" for c, t in schema.REVISION_COLUMNS)
    t0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    measures = (1,) * 9

    def rev(rid, status, hours):
        return (rid, dt.date(2024, 6, 30), "11", "Île-de-France", status, *measures, t0 + dt.timedelta(hours=hours))

    target = os.path.join(_scratch(), "state")
    incremental.apply_revisions(spark, spark.createDataFrame([rev(1, "consolidee", 5)], cols), target)
    incremental.apply_revisions(spark, spark.createDataFrame([rev(2, "temps_reel", 9)], cols), target)
    assert [r.status for r in incremental.read_revision_state(spark, target).collect()] == ["consolidee"]
    incremental.apply_revisions(spark, spark.createDataFrame([rev(3, "definitive", 1)], cols), target)
    assert [r.revision_id for r in incremental.read_revision_state(spark, target).collect()] == [3]


def test_current_fact_keeps_definitive_days(spark, data_dir):
    staged = cleaning.stage_live(_raw_live(spark, data_dir))
    store = incremental.LiveStore(_scratch())
    incremental.refresh_live_daily(spark, staged, store)
    live_daily = incremental.read_live_daily(spark, store)
    history_daily = live_daily.limit(3).select(
        "day", "region_code", "region", F.lit("n").alias("nature"), *incremental.LIVE_MEASURES,
        *schema.COVERAGE_COLUMNS)
    target = os.path.join(_scratch(), "fact")
    run = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)  # earlier than any live update
    incremental.refresh_current_fact(spark, history_daily, live_daily.limit(0), target, run_time=run)
    incremental.refresh_current_fact(spark, history_daily.limit(0), live_daily, target, run_time=run)
    fact = incremental.read_current_fact(spark, target)
    assert fact.count() == live_daily.count()
    kept = fact.join(history_daily.select(F.col("day").alias("date"), "region_code"), ["date", "region_code"])
    assert {r.status for r in kept.collect()} == {"definitive"}
    assert fact.groupBy("date", "region_code").count().where("count > 1").count() == 0


def test_upsert_adds_new_columns_as_null(spark):
    target = os.path.join(_scratch(), "t")
    first = spark.createDataFrame([(dt.date(2024, 1, 1), "a", 1)], "month date, k string, v int")
    sinks.upsert(spark, first, target, ["k"], "month")
    second = spark.createDataFrame([(dt.date(2024, 1, 1), "b", 2, "x")], "month date, k string, v int, extra string")
    sinks.upsert(spark, second, target, ["k"], "month")
    got = {r.k: r.extra for r in readers.read_table(spark, target).collect()}
    assert got == {"a": None, "b": "x"}


def test_backfill_leaves_other_months_untouched(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    target = os.path.join(_scratch(), "daily")
    warehouse.build_daily_table(spark, data_dir, target)

    def files(month_prefix):
        out = {}
        for d in sorted(os.listdir(target)):
            if d.startswith("month=") and not d.startswith(month_prefix):
                for f in sorted(os.listdir(os.path.join(target, d))):
                    with open(os.path.join(target, d, f), "rb") as fh:
                        out[(d, f)] = fh.read()
        return out

    before = files("month=2024")
    warehouse.backfill_daily(spark, data_dir, target, "2024-01", "2024-12")
    warehouse.backfill_daily(spark, data_dir, target, "2024-01", "2024-12")
    assert files("month=2024") == before
    fresh = os.path.join(_scratch(), "daily")
    warehouse.build_daily_table(spark, data_dir, fresh)
    _same(readers.read_table(spark, target), readers.read_table(spark, fresh))


def _split_feed(data_dir: str, parts: int):
    """The feed as several tables, one per group of snapshots in publication order, with the
    file name each is written to."""
    table = pq.read_table(readers.table_path(data_dir, schema.LIVE_TABLE)).sort_by(
        [("published_at", "ascending"), ("snapshot_id", "ascending")])
    folder = _scratch()
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    chunks = [c for c in chunks if c.num_rows]
    names = [os.path.join(folder, f"part-{i:03d}.parquet") for i in range(len(chunks))]
    return folder, chunks, names


def test_stream_ingest_survives_a_restart(spark, data_dir):
    folder, chunks, names = _split_feed(data_dir, 4)
    target, checkpoint = os.path.join(_scratch(), "staged"), os.path.join(_scratch(), "ckpt")
    for chunk, name in list(zip(chunks, names))[:2]:
        pq.write_table(chunk, name)
    live.ingest_live(spark, folder, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    live.ingest_live(spark, folder, target, checkpoint).awaitTermination()  # nothing new: no repeats
    for chunk, name in list(zip(chunks, names))[2:]:
        pq.write_table(chunk, name)
    live.ingest_live(spark, folder, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    expected = cleaning.stage_live(_raw_live(spark, data_dir))
    _same(spark.read.parquet(target).select(*cleaning.STAGED_LIVE_COLUMNS), expected)


def test_streamed_live_daily_equals_batch(spark, data_dir):
    folder, chunks, names = _split_feed(data_dir, 3)
    for chunk, name in zip(chunks, names):
        pq.write_table(chunk, name)
    store = incremental.LiveStore(_scratch())
    checkpoint = os.path.join(_scratch(), "ckpt")
    live.stream_live_daily(spark, folder, store, checkpoint, max_files_per_trigger=1).awaitTermination()
    batch = incremental.LiveStore(_scratch())
    incremental.refresh_live_daily(spark, cleaning.stage_live(_raw_live(spark, data_dir)), batch)
    _same(incremental.read_live_daily(spark, store), incremental.read_live_daily(spark, batch))


def test_streamed_day_totals_match_latest_versions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    folder, chunks, names = _split_feed(data_dir, 2)
    for chunk, name in zip(chunks, names):
        pq.write_table(chunk, name)
    target, checkpoint = os.path.join(_scratch(), "totals"), os.path.join(_scratch(), "ckpt")
    live.stream_daily_totals(spark, folder, target, checkpoint, lateness="3650 days",
                             max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(target).select("day", "region_code", "consumption", "readings")
    latest = incremental.latest_readings(cleaning.stage_live(_raw_live(spark, data_dir)))
    expected = latest.groupBy(F.to_date("ts").alias("day"), "region_code").agg(
        F.sum("consumption").alias("consumption"), F.count(F.lit(1)).alias("readings"))
    _same(got, expected)


def test_streamed_snapshot_quality_equals_batch(spark, data_dir):
    from gridmart.operators import quality

    folder, chunks, names = _split_feed(data_dir, 3)
    pq.write_table(chunks[0], names[0])
    target, checkpoint = os.path.join(_scratch(), "quality"), os.path.join(_scratch(), "ckpt")
    live.stream_snapshot_quality(spark, folder, target, checkpoint).awaitTermination()
    for chunk, name in list(zip(chunks, names))[1:]:
        pq.write_table(chunk, name)
    live.stream_snapshot_quality(spark, folder, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(target).drop("bucket")
    expected = quality.live_snapshot_quality(_raw_live(spark, data_dir))
    _same(got.select(*expected.columns), expected)


def test_streamed_day_totals_survive_a_restart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    folder, chunks, names = _split_feed(data_dir, 3)
    target, checkpoint = os.path.join(_scratch(), "totals"), os.path.join(_scratch(), "ckpt")
    pq.write_table(chunks[0], names[0])
    live.stream_daily_totals(spark, folder, target, checkpoint, lateness="3650 days").awaitTermination()
    for chunk, name in list(zip(chunks, names))[1:]:
        pq.write_table(chunk, name)
    live.stream_daily_totals(spark, folder, target, checkpoint, lateness="3650 days",
                             max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(target).select("day", "region_code", "consumption", "readings")
    latest = incremental.latest_readings(cleaning.stage_live(_raw_live(spark, data_dir)))
    expected = latest.groupBy(F.to_date("ts").alias("day"), "region_code").agg(
        F.sum("consumption").alias("consumption"), F.count(F.lit(1)).alias("readings"))
    _same(got, expected)
