"""Region-days kept up to date from split, repeated and late deliveries. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridmart import runtime, schema
from gridmart.operators import cleaning, incremental, region_days
from gridmart.sources import readers, sinks

UTC = dt.timezone.utc
DAY = dt.date(2024, 12, 30)


def table(spark, columns, rows):
    return spark.createDataFrame([tuple(r.get(c) for c, _ in columns) for r in rows],
                                 ", ".join(f"{c} {t}" for c, t in columns))


def history(spark, rows):
    return cleaning.stage_history(table(spark, schema.HISTORY_COLUMNS, [
        dict(ts=dt.datetime(*t), region_code=code, consumption=mw, solar=mw) for t, code, mw in rows]))


def live(spark, rows):
    return cleaning.stage_live(table(spark, schema.LIVE_COLUMNS, [
        dict(snapshot_id=s, published_at=dt.datetime(2025, 1, 2, s, tzinfo=UTC), ts=dt.datetime(*t), region_code=code,
             consumption=mw) for s, t, code, mw in rows]))


def revisions(spark, rows):
    return table(spark, schema.REVISION_COLUMNS, [
        dict(revision_id=i, day=day, region_code=code, status=status, consumption=mw,
             updated_at=dt.datetime(2025, 1, hour, tzinfo=UTC)) for i, day, code, status, mw, hour in rows])


HISTORY = [((2024, 11, 5, 8), "11", 1000), ((2024, 11, 5, 9), "11", 5), ((2024, 11, 6, 8), "94", 700)]
LIVE = [(1, (2024, 11, 5, 8), "11", 9), (1, (2024, 12, 30, 8), "11", 400), (2, (2024, 12, 30, 9), "11", 500),
        (3, (2024, 12, 30, 8), "11", 410), (2, (2024, 12, 31, 8), "11", 300)]
REVISIONS = [(7, DAY, "11", "consolidee", 950, 3), (8, DAY, "11", "temps_reel", 1, 9),
             (9, dt.date(2025, 1, 4), "75", "draft", 2000, 5)]


def rows_of(spark, store):
    ids = region_days.read_region_days(spark, store)
    return sorted(ids.select("date", "region_code", "status", "source", "revision_id", "consumption_gwh", "coverage"
                             ).collect())


@pytest.fixture(scope="module")
def at_once(spark):
    store = region_days.RegionDayStore(runtime.new_run_dir(spark, "test"))
    region_days.update(spark, history(spark, HISTORY), live(spark, LIVE), revisions(spark, REVISIONS), store)
    return store


def test_best_source_wins_and_halves_round_up(spark, at_once):
    assert [tuple(r) for r in rows_of(spark, at_once)] == [
        (dt.date(2024, 11, 5), "11", "definitive", "history", None, 1.01, 100.0),
        (dt.date(2024, 11, 6), "94", "definitive", "history", None, 0.7, 100.0),
        (DAY, "11", "consolidee", "revision", 7, 0.95, 0.0),
        (dt.date(2024, 12, 31), "11", "temps_reel", "live", None, 0.3, 0.0),
        (dt.date(2025, 1, 4), "75", "draft", "revision", 9, 2.0, 0.0)]


def test_deliveries_in_parts_any_order_and_twice_give_the_same(spark, at_once):
    store = region_days.RegionDayStore(runtime.new_run_dir(spark, "test"))
    ids = {}
    for h, l, r in ((HISTORY[1:], LIVE[3:], REVISIONS[:2]), (HISTORY[:2], LIVE[:4], REVISIONS[2:])):
        region_days.update(spark, history(spark, h), live(spark, l), revisions(spark, r), store)
        new = {(x.date, x.region_code): (x.time_id, x.geography_id) for x in
               region_days.read_region_days(spark, store).collect()}
        assert ids.items() <= new.items()
        ids = new
    assert rows_of(spark, store) == rows_of(spark, at_once)
    assert len({t for t, _ in ids.values()}) == 5 and len({g for _, g in ids.values()}) == 3

    files = lambda: sorted(f for _, _, names in os.walk(store.fact) for f in names if f.endswith(".parquet"))
    before = files()
    region_days.update(spark, history(spark, HISTORY), live(spark, LIVE), revisions(spark, REVISIONS[1:]), store)
    assert files() == before  # nothing changed, so no month was rewritten

    region_days.update(spark, history(spark, HISTORY[:1]), live(spark, []),
                       revisions(spark, REVISIONS[2:]).withColumn("remark", F.lit("new")), store)
    found = readers.read_table(spark, store.fact)
    assert {(r.region_code, r.remark) for r in found.collect()} == {("11", None), ("94", None), ("75", "new")}

    region_days.update(spark, history(spark, HISTORY[2:]), live(spark, []), revisions(spark, []), store,
                       full_refresh=True)
    assert [r.region_code for r in rows_of(spark, store)] == ["94"]


def test_delivered_readings_are_counted_in_small_portions(spark, monkeypatch):
    """A task that groups whole readings holds all it reads, so it reads few of them, in later deliveries too."""
    monkeypatch.setattr(runtime, "SMALL_FILE_ROWS", 10)
    portions, files, deal = [], [], sinks.rebalanced

    def noted(df, partition_by):
        if "copies" in df.columns:
            portions.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
            files.append(len(df.inputFiles()))
        return deal(df, partition_by)

    monkeypatch.setattr(sinks, "rebalanced", noted)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    store = region_days.RegionDayStore(runtime.new_run_dir(spark, "test"))
    for day in (5, 6):
        rows = [((2024, 11, day, hour), code, hour) for hour in range(20) for code in ("11", "24")]
        region_days.refresh_history(spark, history(spark, rows + rows[:1]), store)
    assert files[0] >= 4 and len(portions) > 1 and set(portions) == {runtime.SMALL_PORTION}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
    found = readers.read_table(spark, store.history)
    assert (found.count(), found.where("copies = 2").count()) == (80, 2)


def test_timeline_leaves_out_versions_outranked_at_birth(spark):
    late = REVISIONS[:2] + [(10, DAY, "11", "consolidee", 960, 3), (11, DAY, "11", "definitive", 970, 12)]
    found = incremental.revision_timeline(revisions(spark, late + late[:1])).orderBy("valid_from").collect()
    assert [(r.revision_id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [(10, 3, 12), (11, 12, None)]
