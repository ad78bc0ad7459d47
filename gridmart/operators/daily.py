"""Daily roll-ups of cleaned readings and of live readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart import schema
from gridmart.functions import expressions as X

DAILY_SUMS = ("consumption", "thermal", "nuclear", "solar", "hydro", "pumping", "bio", "wind", "exchanges")


def build_daily(readings: DataFrame, ratios=schema.RATIO_COLUMNS) -> DataFrame:
    """One row per (day, region code, label, nature): nine sums and twelve plain means.

    Labels and natures are grouped exactly as given, so a region-day delivered with two
    natures or two label spellings gives two rows (``quality.duplicate_day_keys`` finds
    them). The grouping key includes the day, so the hot region spreads over many groups
    and partial aggregation absorbs repeated readings before the shuffle.

    ``ratios`` names the ratio columns to average; the star fact needs only coverage, so
    its builder can skip the load factors (and the peak pass they need).
    """
    with_day = readings.withColumn("day", X.day_of("ts"))
    aggs = [F.sum(c).cast("bigint").alias(c) for c in DAILY_SUMS]
    aggs += [F.avg(c).alias(c) for c in ratios]
    keys = ("day", "region_code", "region", "nature")
    return with_day.groupBy(*keys).agg(*aggs).select(*keys, *DAILY_SUMS, *ratios)
