"""Steps that sort or group all readings deal them to tasks in small portions."""

import datetime as dt
import re

import pytest

from gridmart import runtime
from gridmart.operators import run_summaries, runs
from gridmart.sources import sinks

PORTION = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def portions(spark, monkeypatch):
    """The portion in force at each table stored on the way."""
    seen, store = [], runtime.cut_lineage

    def noted(df):
        seen.append(spark.conf.get(PORTION))
        return store(df)

    monkeypatch.setattr(runtime, "cut_lineage", noted)
    return seen


@pytest.fixture
def readings(spark):
    rows = [("r", dt.datetime(2024, 1, 1, h), v) for h, v in enumerate([5, 6, 7, 3, 4])]
    return spark.createDataFrame(rows, "region string, ts timestamp_ntz, consumption int")


def test_longest_rising_runs(spark, readings, portions):
    before = spark.conf.get(PORTION)
    assert [r.run_values for r in runs.longest_rising_runs(readings, k=1).collect()] == ["[6, 7]"]
    assert portions[0] == runtime.SMALL_PORTION and spark.conf.get(PORTION) == before


def test_rising_runs(readings, portions):
    assert [r.length for r in runs.rising_runs(readings).collect()] == [2]
    assert portions == [runtime.SMALL_PORTION]


def test_stored_run_summaries(spark, readings, portions, tmp_path):
    run_summaries.refresh(spark, readings, str(tmp_path / "days"))
    assert [r.length for r in run_summaries.read_runs(spark, str(tmp_path / "days")).collect()] == [2]
    assert portions == [runtime.SMALL_PORTION]


def test_small_tasks_do_not_depend_on_the_partitions_of_the_session(spark):
    rows = spark.range(1000).selectExpr("id % 7 AS k")

    def partitions():
        plan = rows.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
        return int(re.search(r"hashpartitioning\(k#\d+L, (\d+)\)", plan)[1])

    for few, expected in (("8", runtime.MIN_PARTITIONS), ("500", 500)):
        with runtime.settings(spark, {"spark.sql.shuffle.partitions": few}):
            with runtime.small_tasks(spark):
                assert partitions() == expected
            assert partitions() == int(few)


def test_partitioned_writes_split_a_partition_above_their_portion(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "WRITE_PORTION", "64k")
    rows = spark.range(0, 40_000, numPartitions=8).selectExpr("xxhash64(id) AS v", "'a' AS part")

    def files(path):
        return len(spark.read.parquet(str(path)).inputFiles())

    sinks.publish_table(rows, str(tmp_path / "published"), ["part"])
    assert files(tmp_path / "published") > 1
    sinks.overwrite_partitions(rows, str(tmp_path / "published"), ["part"])
    assert files(tmp_path / "published") > 1
    sinks.merge_into_partitions(spark, rows, str(tmp_path / "merged"), "part", lambda stored, new: new,
                                str(tmp_path / "staged"))
    assert files(tmp_path / "staged") > 1
