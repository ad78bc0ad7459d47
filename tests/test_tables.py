"""Stored tables: full refreshes that may be cut short, and columns known without opening files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.sources import readers, sinks, tables

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def rows(spark, *values):
    return spark.createDataFrame(list(values), "month date, k long")


def content(spark, path):
    return sorted(tuple(r) for r in readers.read_table(spark, path).select("month", "k").collect())


@pytest.fixture
def path(spark):
    return os.path.join(runtime.new_run_dir(spark, "test"), "table")


def test_a_refresh_cut_short_leaves_the_old_table(spark, path):
    sinks.publish_table(rows(spark, (JAN, 1), (FEB, 2)), path, ["month"])
    being_read = readers.read_table(spark, path)
    failing = rows(spark, (JAN, 3), (FEB, 4)).withColumn("k", F.when(F.col("k") == 4, F.raise_error(F.lit("cut"))).otherwise(F.col("k")))
    with pytest.raises(Exception, match="cut"):
        sinks.publish_table(failing, path, ["month"])
    assert content(spark, path) == [(JAN, 1), (FEB, 2)]
    sinks.publish_table(rows(spark, (FEB, 5)), path, ["month"])
    assert content(spark, path) == [(FEB, 5)]
    assert being_read.count() == 2  # a reader that began before the switch ends undisturbed
    assert len(tables.find(spark, path).earlier) == 1


def test_upserts_after_a_refresh_reach_the_files_in_use(spark, path):
    for k in (1, 2):
        sinks.publish_table(rows(spark, (JAN, k), (FEB, k)), path, ["month"])
    sinks.upsert(spark, rows(spark, (JAN, 9)), path, ["k"], "month")
    assert content(spark, path) == [(JAN, 2), (JAN, 9), (FEB, 2)]


def test_new_columns_are_noted_and_types_may_not_change(spark, path):
    sinks.publish_table(rows(spark, (JAN, 1), (FEB, 1)), path, ["month"])
    sinks.overwrite_partitions(rows(spark, (FEB, 2)).withColumn("extra", F.lit("x")), path, ["month"])
    assert {(r.k, r.extra) for r in readers.read_table(spark, path).collect()} == {(1, None), (2, "x")}
    with pytest.raises(tables.SchemaChange, match="k .bigint to string"):
        sinks.overwrite_partitions(rows(spark, (FEB, 2)).withColumn("k", F.lit("x")), path, ["month"])


def test_one_month_is_read_without_opening_the_others(spark, path):
    sinks.publish_table(rows(spark, (JAN, 1), (FEB, 2)), path, ["month"])
    for folder, _, names in os.walk(path):
        for name in names if "month=2024-02" in folder else ():
            with open(os.path.join(folder, name), "wb") as damaged:  # unreadable from here on
                damaged.write(b"no parquet")
    assert readers.read_table(spark, path).where(F.col("month") == JAN).collect()[0].k == 1


def test_an_empty_table_keeps_its_columns(spark, path):
    sinks.publish_table(rows(spark), path, ["month"])
    assert sinks.table_exists(spark, path) and readers.read_table(spark, path).columns == ["k", "month"]
    assert content(spark, path) == []
    sinks.upsert(spark, rows(spark, (JAN, 1)), path, ["k"], "month")
    assert content(spark, path) == [(JAN, 1)]
