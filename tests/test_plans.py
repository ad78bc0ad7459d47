"""Physical plans: filters reach the scan, no Python UDF runs in batch jobs, dimensions are
broadcast, and no raw-reading window runs in a single partition."""

import os

import pytest

from gridmart.plans import catalog, jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, data_dir):
    p = plan(jobs.run_monthly_stats(spark, data_dir))
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(consumption), GreaterThanOrEqual(ts,2020-01-01T00:00)" in p
    assert "column_30" not in p  # unused columns are pruned from the scan


@pytest.mark.parametrize("name", ["monthly_stats", "pivot_daily_consumption", "largest_swings", "consumption_cube",
                                  "rising_runs", "region_peaks", "duplicate_readings", "latest_live_readings",
                                  "live_revision_drift", "temperature_sensitivity"])
def test_no_python_in_batch_plans(spark, data_dir, name):
    p = plan(catalog.JOBS[name](spark, data_dir))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_dimensions_are_broadcast(spark, data_dir):
    t = jobs.star_tables(spark, data_dir)
    p = plan(t["fact_daily"])
    assert p.count("BroadcastHashJoin") >= 3


def test_run_detection_never_uses_one_partition(spark, data_dir):
    p = plan(jobs.run_rising_runs(spark, data_dir))
    assert "SinglePartition" not in p


def test_cube_aggregates_before_expanding(spark, data_dir):
    p = plan(jobs.run_consumption_cube(spark, data_dir))
    expand = p.index("Expand")
    assert "HashAggregate" in p[expand:]  # a partial aggregate below the expansion


def test_duplicate_readings_shuffle_no_whole_rows(spark, data_dir):
    p = plan(jobs.run_duplicate_readings(spark, data_dir))
    assert p.count("FileScan") == 1 and "Join" not in p
