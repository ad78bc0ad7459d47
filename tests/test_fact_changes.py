"""Published changes of the fact against the fact itself, rebuilt after every delivery day. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.operators import fact_changes, region_days
from tests.test_region_days import history, live, revisions

DAY = dt.date(2024, 12, 30)
HISTORY = [((2024, 12, 29, 8), "11", 1000)]
LIVE = [(1, (2024, 12, 30, 8), "11", 400), (1, (2024, 12, 30, 9), "11", 500), (1, (2024, 12, 29, 8), "11", 3),
        (1, (2024, 12, 30, 8), "94", 70)]
LATER = [(2, (2024, 12, 30, 8), "11", 650), (2, (2025, 1, 1, 8), "75", 10)]
REVISIONS = [(7, DAY, "94", "draft", 1, 2), (8, DAY, "11", "consolidee", 950, 3), (9, DAY, "11", "temps_reel", 1, 4),
             (10, DAY, "11", "consolidee", 951, 5), (11, dt.date(2024, 12, 29), "11", "definitive", 1, 5)]


def shifted(staged_live, days):
    return staged_live.withColumn("loaded_at", F.col("loaded_at") + F.expr(f"interval {days} days"))


def test_changes_follow_the_fact(spark):
    feed = shifted(live(spark, LIVE), 0).unionByName(shifted(live(spark, LATER), 2))
    versions = revisions(spark, REVISIONS)
    want, known = set(), {}
    rebuilt = region_days.RegionDayStore(runtime.new_run_dir(spark, "test"))
    for day in [None, *(dt.date(2025, 1, d) for d in range(2, 6))]:
        until = F.lit(day).cast("date")
        region_days.update(spark, history(spark, HISTORY), feed.where(F.to_date("loaded_at") <= until),
                           versions.where(F.to_date("updated_at") <= until), rebuilt)
        fact = {(r.date, r.region_code): r for r in region_days.read_region_days(spark, rebuilt).drop(
            "time_id", "geography_id").collect()}
        for key, row in fact.items() if day else ():
            old = known.get(key)
            if row != old:
                want.add((day, *key, "changed" if old else "new", old and old.status, row.status, old and old.source,
                          row.source, old and old.consumption_gwh, row.consumption_gwh))
        known = fact
    assert len(want) == 5

    def published(*batches):
        store = fact_changes.ChangeStore(runtime.new_run_dir(spark, "test"))
        fact_changes.load_history(spark, history(spark, HISTORY), store)
        done = [fact_changes.publish_changes(spark, f, v, store) for f, v in batches]
        return done, {tuple(r) for r in fact_changes.read_changes(spark, store).collect()}

    assert published((feed.unionByName(feed), versions)) == ([True], want)
    early = F.to_date("updated_at") <= dt.date(2025, 1, 3)
    parts = (feed.where(F.to_date("loaded_at") <= dt.date(2025, 1, 3)), versions.where(early)), (feed, versions), (feed, versions)
    assert published(*parts) == ([True, True, False], want)
