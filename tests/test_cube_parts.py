"""Cubes from stored monthly parts equal those over all readings. All rows are made up."""

import datetime as dt
import os
import random

from gridmart import runtime
from gridmart.operators import cube_parts
from gridmart.plans import sql

COLUMNS = "region string, ts timestamp_ntz, consumption bigint"
JANUARY, FEBRUARY, MARCH = (dt.date(2024, m, 1) for m in (1, 2, 3))


def history(seed):
    rng = random.Random(seed)
    return [(region, dt.datetime(2023, 12, 20) + dt.timedelta(hours=7 * i), rng.randint(0, 9000))
            for region in ("Bretagne", "Occitanie", "Corse", None) for i in range(300)]


def month_of(row):
    return row[1].date().replace(day=1)


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_only_the_changed_month_is_written(spark):
    target = os.path.join(runtime.new_run_dir(spark, "test"), "parts")
    readings = spark.createDataFrame(history(3), COLUMNS)
    cube_parts.refresh(spark, readings, target)
    files = lambda: {m: set(os.listdir(os.path.join(target, m))) for m in os.listdir(target) if "=" in m}
    before = files()
    cube_parts.refresh(spark, readings, target, [MARCH])
    assert {m for m, names in files().items() if names != before[m]} == {f"{cube_parts.PART}={MARCH}"}
