"""Consumption cubes kept up to date month by month.

Every total that names a month or a day rests on one month's readings. These totals are stored, partitioned
by month, as whole MW sums; those above them (by year, zone, region and overall) are added up from the
stored monthly ones. A delivery recomputes only the months it changes, and no report reads readings again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.functions import expressions as X
from gridmart.operators import cubes
from gridmart.sources import readers, sinks

PART = "month_start"
LEVELS = cubes.CUBE_LEVELS
ALL_SETS = tuple(s for n in range(len(LEVELS), -1, -1) for s in combinations(LEVELS, n))
# The levels whose totals can span months.
ABOVE = tuple(c for c in LEVELS if c not in ("month", "day"))
# The stored totals that those above are added up from.
MONTHLY = ("year", "month", "zone", "region")


def _within_month(levels: Collection[str]) -> bool:
    return "month" in levels or "day" in levels


def _grouping_id(levels: Collection[str]) -> int:
    """Spark's grouping id: one bit per level, set where the total is over all of its values."""
    return sum(1 << i for i, c in enumerate(reversed(LEVELS)) if c not in levels)


def monthly_parts(readings: DataFrame) -> DataFrame:
    """All totals within a month, with the month's first day and the grouping id of their levels."""
    cells = cubes.daily_label_consumption(readings).withColumn(PART, F.to_date("month", "yyyy-MM"))
    sets = [[PART, *s] for s in ALL_SETS if _within_month(s)]
    return cells.groupingSets(sets, PART, *LEVELS).agg(
        F.grouping_id().cast("int").alias("levels"), F.sum("consumption").alias("consumption"))


def refresh(spark: SparkSession, readings: DataFrame, target: str, months: Collection[dt.date] = ()) -> None:
    """Compute the parts of ``months`` (given by their first days) anew, or of all months if none are given.

    ``readings`` must hold all readings of those months; others are not read. A month that no longer has a
    reading loses its part. Running it again changes nothing.
    """
    if not months or not sinks.table_exists(spark, target):
        sinks.publish_table(monthly_parts(readings), target, [PART])
        return
    following = {m: (m + dt.timedelta(days=31)).replace(day=1) for m in months}
    inside = reduce(or_, ((F.col("ts") >= X.ntz_literal(m)) & (F.col("ts") < X.ntz_literal(following[m]))
                          for m in months))
    with runtime.scratch_dir(spark, "cube_parts") as staging:
        monthly_parts(readings.where(inside)).write.parquet(staging)
        parts = spark.read.parquet(staging)
        found = {r[0] for r in parts.select(PART).distinct().collect()}  # at most one row a month
        sinks.overwrite_partitions(parts, target, [PART])
        for month in set(months) - found:
            sinks.empty_partition(spark, target, PART, month)


def read_totals(spark: SparkSession, target: str, sets: Sequence[Sequence[str]] = ALL_SETS) -> DataFrame:
    """Consumption / 1000 at the chosen sets of levels (default: the whole cube), from the stored parts."""
    parts = readers.read_table(spark, target)
    within = [_grouping_id(s) for s in sets if _within_month(s)]
    totals = parts.where(F.col("levels").isin(within)).select(*LEVELS, "consumption")
    above = [list(s) for s in sets if not _within_month(s)]
    if above:
        monthly = parts.where(F.col("levels") == _grouping_id(MONTHLY))
        totals = totals.unionByName(
            monthly.groupingSets(above, *ABOVE).agg(F.sum("consumption").alias("consumption")), allowMissingColumns=True)
    return totals.select(*LEVELS, X.to_gwh(F.col("consumption")).alias("consumption_gwh"))
