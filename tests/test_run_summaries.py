"""Stored day summaries give the same rising runs as all readings at once. All rows are made up."""

import datetime as dt
import os
import random

from gridmart import runtime
from gridmart.operators import run_summaries, runs
from gridmart.plans import sql


def history(seed):
    rng, rows = random.Random(seed), []
    for region in ("A", "B", None):
        for i in range(0, 24 * 70, 5):  # seventy days over three months
            t = dt.datetime(2024, 1, 20) + dt.timedelta(hours=i)
            rows += [(region, t, rng.choice([i, i, rng.randint(0, 9)]))] * rng.choice([1, 1, 1, 2])
    return rows


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_refreshed_days_equal_a_full_run(spark):
    columns = "region string, ts timestamp_ntz, consumption bigint"
    target = os.path.join(runtime.new_run_dir(spark, "test"), "summaries")
    old, new = history(1), history(2)
    first, last = dt.date(2024, 2, 10), dt.date(2024, 3, 5)
    inside = lambda row: first <= row[1].date() < last
    run_summaries.refresh(spark, spark.createDataFrame(old, columns), target)
    # only the readings of the refreshed days are at hand, and one day has lost all of its own
    changed = [r for r in new if inside(r) and r[1].date() != dt.date(2024, 2, 20)]
    whole = spark.createDataFrame([r for r in old if not inside(r)] + changed, columns)
    for _ in range(2):
        run_summaries.refresh(spark, spark.createDataFrame(changed, columns), target, first, last)
        found = run_summaries.read_runs(spark, target)
        assert same(found, runs.rising_runs(whole))
    assert same(runs.longest_rising_runs(whole, found=found), runs.longest_rising_runs(whole))


def test_a_month_without_readings_loses_its_summaries(spark):
    columns = "region string, ts timestamp_ntz, consumption bigint"
    target = os.path.join(runtime.new_run_dir(spark, "test"), "summaries")
    readings = spark.createDataFrame(history(3), columns)
    run_summaries.refresh(spark, readings, target)
    february = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    run_summaries.refresh(spark, readings.limit(0), target, *february)
    left = readings.where("month(ts) <> 2")
    assert same(run_summaries.read_runs(spark, target), runs.rising_runs(left))
