"""Rising runs kept up to date day by day.

A run can cross midnight, but what a day adds to it depends on that day's readings alone: its rising
stretches and its first and last reading. These summaries are stored, partitioned by month. A delivery
summarises only the days it brings; runs are then stitched from the summaries, without the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.functions import expressions as X
from gridmart.operators import incremental, runs
from gridmart.sources import readers, sinks

MONTH = incremental.MONTH


def _summaries(readings: DataFrame) -> DataFrame:
    with runtime.small_tasks(readings.sparkSession):
        days = runtime.cut_lineage(runs.summarize_chunks(readings, "day", min_length=2))
    return incremental.with_month(days.withColumn("day", F.date_from_unix_date(F.col("chunk").cast("int"))), "day")


@runtime.temporary_tables()
def refresh(spark: SparkSession, readings: DataFrame, target: str, start: dt.date | None = None,
            end: dt.date | None = None) -> None:
    """Summarise the days from ``start`` to before ``end`` anew; a missing bound means no bound.

    ``readings`` must hold all readings of those days; others are not read. Days that no longer have a reading
    lose their summary. Running it again changes nothing.
    """
    since, until = start or dt.date.min, end or dt.date.max
    if start:
        readings = readings.where(F.col("ts") >= X.ntz_literal(start))
    if end:
        readings = readings.where(F.col("ts") < X.ntz_literal(end))
    new = _summaries(readings)
    if not sinks.table_exists(spark, target) or not (start or end):
        sinks.publish_table(new, target, [MONTH])
        return
    stored = readers.read_table(spark, target)
    touched = stored.where(F.col(MONTH).between(F.lit(since.replace(day=1)), F.lit(until - dt.timedelta(days=1))))
    kept = touched.where((F.col("day") < F.lit(since)) | (F.col("day") >= F.lit(until)))
    with runtime.scratch_dir(spark, "run_summaries") as staging:
        kept.unionByName(new).write.parquet(staging)
        merged = spark.read.schema(stored.schema).parquet(staging)
        emptied = touched.select(MONTH).distinct().join(merged, MONTH, "left_anti").collect()  # at most one row a month
        sinks.overwrite_partitions(merged, target, [MONTH])
        for row in emptied:
            sinks.empty_partition(spark, target, MONTH, row[0])


def read_runs(spark: SparkSession, target: str, min_length: int = 2) -> DataFrame:
    """Every run of at least ``min_length`` (two or more) rising readings; the same as ``runs.rising_runs``."""
    return runs.whole_runs(readers.read_table(spark, target), min_length)
