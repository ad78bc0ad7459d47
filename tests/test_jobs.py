"""Job-level properties on the smallest tables: schema checks, repartitioning changes
nothing, subtotals add up, the quality report covers every declared check."""

import os

import pytest
from pyspark.sql import functions as F

from gridmart import schema
from gridmart.operators import cleaning
from gridmart.plans import catalog, warehouse
from gridmart.sources import readers
from tests import compare


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_missing_required_column_fails_on_read(spark, data_dir, tmp_path):
    raw = spark.read.parquet(readers.table_path(data_dir, schema.HISTORY_TABLE)).drop("consumption")
    path = str(tmp_path / "history.parquet")
    raw.write.parquet(path)
    with pytest.raises(readers.SchemaError, match="consumption"):
        readers.read_history(spark, path)


def test_wind_given_as_numbers_is_accepted(spark, data_dir):
    raw = readers.read_history(spark, readers.table_path(data_dir, schema.HISTORY_TABLE))
    numeric = raw.withColumn("wind", F.when(F.col("wind").rlike("^ *[0-9]+ *$"), F.trim("wind").cast("bigint")))
    staged = cleaning.stage_history(readers.conform(numeric, schema.HISTORY_COLUMNS, "history"))
    assert dict(staged.dtypes)["wind"] == "bigint"


@pytest.mark.parametrize("name", ["rising_runs", "build_daily", "consumption_rollup", "latest_live_readings",
                                  "star_cuboid"])
def test_partition_count_changes_nothing(spark, data_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = compare.spark_rows(catalog.JOBS[name](spark, data_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = compare.spark_rows(catalog.JOBS[name](spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert compare.diff(few, many) == ""


def test_unrounded_subtotals_add_up(spark, data_dir):
    yearly = catalog.JOBS["annual_renewables"](spark, data_dir)
    total = yearly.agg(F.sum("readings")).first()[0]
    staged = cleaning.stage_history(readers.read_history(spark, readers.table_path(data_dir, schema.HISTORY_TABLE)))
    assert total == staged.count()
    monthly = catalog.JOBS["net_exchange_monthly"](spark, data_dir)
    net = monthly.agg(F.sum("net_gwh")).first()[0]
    direct = staged.agg(F.sum("exchanges")).first()[0] / 1000.0
    assert net == pytest.approx(direct, rel=1e-12)


def test_quality_report_covers_every_check(spark, data_dir, tmp_path):
    tables = warehouse.load_tables(spark, warehouse.build(spark, data_dir, str(tmp_path / "wh")))
    report = {r.check_name: r.failures for r in warehouse.quality_report(tables, str(tmp_path / "f")).collect()}
    assert len(report) == 27
    assert report["not_null:fact_daily.time_id"] == 0
    assert report["relationship:fact_daily.geography_id"] == 0
    stored = spark.read.parquet(str(tmp_path / "f"))
    assert stored.count() == sum(report.values())


def test_bad_measure_text_is_quarantined_and_stops_staging(spark, data_dir):
    from gridmart.operators import quality

    history = readers.read_history(spark, readers.table_path(data_dir, schema.HISTORY_TABLE))
    # A made-up corrupted delivery: one wind text that is neither a number nor a sentinel.
    corrupted = history.limit(1).withColumn("wind", F.lit("12,5")).unionByName(history)
    live = readers.read_live(spark, readers.table_path(data_dir, schema.LIVE_TABLE))
    bad = quality.quarantine_unparseable(corrupted, live).where("column_name = 'wind'").collect()
    assert [r.raw_value for r in bad] == ["12,5"]
    with pytest.raises(Exception, match="unparseable wind"):
        cleaning.stage_history(corrupted).collect()
