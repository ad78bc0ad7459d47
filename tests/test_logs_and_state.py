"""Compacted logs still recognise deliveries, and streamed totals keep their state on disk. All rows are made up."""

import datetime as dt
import os

from gridmart import runtime
from gridmart.operators import cleaning, incremental
from gridmart.sources import readers
from gridmart.streaming import live


def feed(spark, *readings):
    """Live rows given as (snapshot, hour, consumption)."""
    rows = [{"snapshot_id": s, "published_at": dt.datetime(2025, 1, 2, s, tzinfo=dt.timezone.utc), "region_code": "11",
             "ts": dt.datetime(2025, 1, 1, hour), "consumption": mw} for s, hour, mw in readings]
    schema = readers.live_schema()
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_compacted_logs_recognise_replays(spark):
    store = incremental.LiveStore(runtime.new_run_dir(spark, "test"))
    parts = [cleaning.stage_live(feed(spark, (1, 1, 10))), cleaning.stage_live(feed(spark, (1, 2, 20))),
             cleaning.stage_live(feed(spark, (2, 1, 11)))]
    for part in parts:
        assert incremental.refresh_live_daily(spark, part, store)
    noted = incremental.open_changes(spark, store.changes, f"{store.root}/none")
    before = incremental.read_live_daily(spark, store).collect()
    for _ in range(2):
        incremental.compact_logs(spark, store)
        log = readers.read_table(spark, store.applied)
        assert sorted((r.snapshot_id, len(r.parts)) for r in log.collect()) == [(1, 2), (2, 1)]
        assert readers.read_table(spark, store.changes).count() == 1
        assert incremental.open_changes(spark, store.changes, f"{store.root}/none") == noted
        assert not any(incremental.refresh_live_daily(spark, part, store) for part in parts)
    assert incremental.read_live_daily(spark, store).collect() == before
    assert incremental.refresh_live_daily(spark, cleaning.stage_live(feed(spark, (3, 3, 5))), store)
    assert [r.consumption for r in incremental.read_live_daily(spark, store).collect()] == [11 + 20 + 5]


def test_streamed_totals_go_on_from_state_on_disk(spark, tmp_path):
    root = runtime.new_run_dir(spark, "test")
    target, checkpoint, folder = os.path.join(root, "totals"), os.path.join(root, "checkpoint"), str(tmp_path / "feed")
    provider = "spark.sql.streaming.stateStore.providerClass"
    usual, found = spark.conf.get(provider, None), []
    for rows in ([(1, 1, 10), (1, 2, 20)], [(3, 1, 12)], [(2, 1, 11)]):  # the last snapshot comes late
        feed(spark, *rows).coalesce(1).write.mode("append").parquet(folder)
        live.stream_daily_totals(spark, folder, target, checkpoint).awaitTermination()
        found += [(r.readings, r.consumption) for r in live.read_daily_totals(spark, target).collect()]
    assert found == [(2, 30), (2, 32), (2, 32)]
    names = [name for _, _, files in os.walk(os.path.join(checkpoint, "state")) for name in files]
    assert any(name.endswith(".changelog") for name in names)
    assert spark.conf.get(provider, None) == usual


def test_refreshes_leave_no_intermediate_tables(spark):
    store = incremental.LiveStore(runtime.new_run_dir(spark, "test"))
    runs = os.path.dirname(store.root)
    before = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    for row in ((1, 1, 10), (2, 1, 11)):
        incremental.refresh_live_daily(spark, cleaning.stage_live(feed(spark, row)), store)
        incremental.refresh_fact_from_live(spark, store, os.path.join(store.root, "fact"))
    assert set(os.listdir(runs)) - before == {os.path.basename(store.root)}
    with runtime.temporary_tables():
        stored = runtime.cut_lineage(spark.range(3))
        with runtime.temporary_tables():
            runtime.cut_lineage(spark.range(4))
        assert stored.count() == 3  # an inner block removes only its own
        assert len(set(os.listdir(runs)) - before) == 2
    assert set(os.listdir(runs)) - before == {os.path.basename(store.root)}
