"""Analyses of a few made-up readings, with results worked out by hand."""

import datetime as dt

from gridmart import schema
from gridmart.operators import analyses
from gridmart.plans import warehouse

COLUMNS = ("ts", "region", "consumption", *schema.SOURCES, "pumping")


def readings(spark, *rows):
    filled = [tuple({**dict.fromkeys(COLUMNS, 0), **r}[c] for c in COLUMNS) for r in rows]
    return spark.createDataFrame(filled, "ts timestamp_ntz, region string, " + ", ".join(
        f"{c} bigint" for c in COLUMNS[2:]))


def test_monthly_stats(spark):
    rows = readings(
        spark,
        dict(ts=dt.datetime(2020, 1, 1), region="Bretagne", consumption=100, thermal=10, pumping=-4),
        dict(ts=dt.datetime(2020, 1, 31, 23, 45), region="Bretagne", consumption=301, solar=25),
        dict(ts=dt.datetime(2021, 1, 1), region="Bretagne", consumption=9))
    found = [tuple(r) for r in analyses.monthly_stats(rows).collect()]
    assert found == [(dt.date(2020, 1, 1), "January", "Bretagne", 6, 16.0, 25, 0.031, 100, 201.0, 301, 0.401)]


def test_daily_pivot_keeps_days_of_unlisted_labels(spark):
    rows = readings(
        spark,
        dict(ts=dt.datetime(2020, 1, 1, 1), region="Bretagne", consumption=100),
        dict(ts=dt.datetime(2020, 1, 1, 2), region="Bretagne", consumption=50),
        dict(ts=dt.datetime(2020, 1, 1, 2), region="Normandie", consumption=7),
        dict(ts=dt.datetime(2020, 1, 2), region="BRETAGNE", consumption=3))
    found = {r.day.day: r for r in analyses.pivot_daily(rows).collect()}
    assert (found[1].bretagne, found[1].normandie, found[1].occitanie) == (150, 7, 0)
    assert sum(found[2][1:]) == 0


def test_overshoot_day_and_running_totals(spark):
    rows = readings(
        spark,
        dict(ts=dt.datetime(2020, 1, 1), region="Bretagne", consumption=1000, solar=2500, nuclear=9000),
        dict(ts=dt.datetime(2020, 3, 1), region="Normandie", consumption=1100, pumping=-400),
        dict(ts=dt.datetime(2020, 3, 2), region="Bretagne", consumption=900),
        dict(ts=dt.datetime(2021, 5, 1), region="Bretagne", consumption=5, wind=600))
    # 2020: 2,500 - 400 = 2,100 MW, reached by 1,000 + 1,100 on 1 March; 2021 never reaches 600.
    assert [tuple(r) for r in analyses.overshoot_day(rows).collect()] == [(2020, dt.date(2020, 3, 1), 2.1, 2.1)]
    running = analyses.year_to_date(rows).orderBy("day").collect()
    assert [r.running_gwh for r in running] == [1.0, 2.1, 3.0, 0.005]
    renewable = {r.year: (r.renewable_gwh, r.readings) for r in analyses.annual_renewables(rows).collect()}
    assert renewable == {2020: (2.1, 3), 2021: (0.6, 1)}


def test_checks_of_one_layer_need_only_its_tables(spark):
    dim = spark.createDataFrame([(1, "11"), (2, "11"), (3, None)], "geography_id bigint, region_code string")
    found = {r.check_name: r.failures for r in warehouse.quality_report({"dim_geography": dim}).collect()}
    assert found.keys() == {f"{kind}:dim_geography.{c}" for kind in ("not_null", "unique")
                            for c in ("geography_id", "region_code")}
    assert found["not_null:dim_geography.region_code"] == 1 and found["unique:dim_geography.region_code"] > 0
    assert found["unique:dim_geography.geography_id"] == 0
    daily = spark.createDataFrame([(dt.date(2020, 1, 1), "11")] * 2, "day date, region_code string")
    found = warehouse.quality_report({"daily": daily}).collect()
    assert [r.check_name for r in found] == ["unique_key:daily.day_region_code"] and found[0].failures > 0
