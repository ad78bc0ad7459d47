"""The analytical questions asked of the readings: monthly statistics, the daily pivot,
rolling and cumulative windows, day-over-day swings and the renewable overshoot day.

Windows never run over raw readings partitioned by region alone: readings are first
summed per day (a partial-aggregating group-by), and the windows then sort a few
thousand daily rows per region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart import runtime, schema
from gridmart.functions import expressions as X

# Partition column of tables stored by month.
MONTH = "month"


def filter_year(readings: DataFrame, year: int, ts: str = "ts") -> DataFrame:
    """Readings of one calendar year, as a range predicate that reaches the Parquet scan."""
    return filter_period(readings, f"{year:04d}-01-01", f"{year + 1:04d}-01-01", ts)


def filter_period(readings: DataFrame, start, end, ts: str = "ts") -> DataFrame:
    """Readings with ``start <= ts < end``; of a table stored by month, only the months needed are read."""
    if MONTH in readings.columns:
        first, last = (F.trunc(F.lit(str(d)).cast("date"), "month") for d in (start, end))
        readings = readings.where(F.col(MONTH).between(first, last))
    return readings.where(X.period_range(ts, start, end))


def sort_result(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort on several keys with NULLs last, for presenting a small result."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def sort_subtotals_last(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort a cube so each subtotal (NULL key) follows the details it sums."""
    return sort_result(df, cols)


def filter_groups(grouped: DataFrame, condition) -> DataFrame:
    """Keep aggregated groups meeting ``condition`` (a HAVING clause)."""
    return grouped.where(condition)


def join_threshold(running: DataFrame, targets: DataFrame, key: str = "year", value: str = "running_gwh",
                   threshold: str = "target_gwh") -> DataFrame:
    """Rows whose running value reached the target of their key: an equi-join on the key
    (one target row per key) followed by the threshold filter."""
    return running.join(targets, key).where(F.col(value) >= F.col(threshold))


def monthly_stats(readings: DataFrame, year: int | None = 2020) -> DataFrame:
    """Per month and region label: min, rounded mean and max of production and consumption in MW,
    and monthly sums / 1000.

    Production counts pumping, as the monthly report always has. ``readings`` are
    zero-filled readings; ``year=None`` keeps every year.
    """
    if year is not None:
        readings = filter_year(readings, year)
    r = readings.select(
        X.month_start("ts").alias("month_start"),
        "region",
        X.total_production(include_pumping=True).alias("production"),
        "consumption",
    )
    stats = r.groupBy("month_start", "region").agg(
        F.min("production").alias("min_production"),
        F.avg("production").alias("avg_production"),
        F.max("production").alias("max_production"),
        F.sum("production").alias("production_sum"),
        F.min("consumption").alias("min_consumption"),
        F.avg("consumption").alias("avg_consumption"),
        F.max("consumption").alias("max_consumption"),
        F.sum("consumption").alias("consumption_sum"),
    )
    return stats.select(
        "month_start",
        X.english_month_name("month_start").alias("month_name"),
        "region",
        F.col("min_production").cast("bigint").alias("min_production"),
        X.rnd("avg_production", 0).alias("avg_production"),
        F.col("max_production").cast("bigint").alias("max_production"),
        X.to_gwh("production_sum", digits=None).alias("production_gwh"),
        F.col("min_consumption").cast("bigint").alias("min_consumption"),
        X.rnd("avg_consumption", 0).alias("avg_consumption"),
        F.col("max_consumption").cast("bigint").alias("max_consumption"),
        X.to_gwh("consumption_sum", digits=None).alias("consumption_gwh"),
    )


def pivot_daily(readings: DataFrame, regions: Sequence[tuple[str, str]] = schema.MAINLAND_REGIONS) -> DataFrame:
    """One row per day with the summed consumption of each listed region label in its own column.

    A day appears if it has any reading, even of an unlisted label; a listed region with
    no reading that day shows 0. Values are summed MW.
    """
    labels = [label for label, _ in regions]
    daily = readings.select(X.day_of("ts").alias("day"), "region", "consumption")
    pivoted = daily.groupBy("day").pivot("region", labels).agg(F.sum("consumption"))
    return pivoted.select(
        "day", *[F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("bigint").alias(name) for label, name in regions]
    )


def daily_totals_by_label(readings: DataFrame) -> DataFrame:
    """Consumption summed per calendar day and region label."""
    return readings.groupBy(X.day_of("ts").alias("day"), "region").agg(F.sum("consumption").alias("consumption"))


def rolling_consumption(readings: DataFrame, start="2024-02-15", end="2024-03-15", days: int = 30) -> DataFrame:
    """Each label's daily consumption summed over the calendar days ``day - days`` .. ``day``, / 1000.

    The period filter is applied first, so days before ``start`` never enter a window. The
    frame is a RANGE over the day number, so missing days add nothing.
    """
    if start is not None and end is not None:
        readings = filter_period(readings, start, end)
    daily = daily_totals_by_label(readings)
    w = Window.partitionBy("region").orderBy(F.unix_date("day")).rangeBetween(-days, 0)
    return daily.select(
        "day", "region", X.rnd(F.sum("consumption").over(w).cast("double") / F.lit(1000.0), 0).alias("rolling_gwh")
    )


def daily_change(daily: DataFrame) -> DataFrame:
    """Daily consumption minus that of the label's previous daily row (by day, nature, code).

    The previous row may be days earlier or the same day (two natures); the first row of
    a label has no change.
    """
    w = Window.partitionBy("region").orderBy(
        F.col("day").asc_nulls_last(), F.col("nature").asc_nulls_last(), F.col("region_code").asc_nulls_last()
    )
    return daily.select(
        "day", "region", "nature", "region_code", "consumption",
        (F.col("consumption") - F.lag("consumption").over(w)).cast("bigint").alias("change"),
    )


def largest_swings(daily: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest absolute day-over-day changes, signed, ranked 1..k.

    The top-k cut runs as a partial top-k in every task (``TakeOrderedAndProject``); only
    the k winners are numbered.
    """
    changes = daily_change(daily)
    order = [
        F.abs(F.col("change")).desc_nulls_last(),
        F.col("day").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
        F.col("nature").asc_nulls_last(),
    ]
    top = changes.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "day", "region", "nature", "change"
    ).orderBy("rank")


def national_daily_consumption(readings: DataFrame) -> DataFrame:
    """National consumption per calendar day."""
    return readings.groupBy(X.day_of("ts").alias("day")).agg(F.sum("consumption").alias("consumption"))


def year_to_date(readings: DataFrame) -> DataFrame:
    """Per day: national consumption / 1000 and its running sum since 1 January."""
    daily = national_daily_consumption(readings).withColumn("year", F.year("day").cast("int"))
    w = Window.partitionBy("year").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        "year",
        X.to_gwh("consumption", digits=None).alias("daily_gwh"),
        X.to_gwh(F.sum("consumption").over(w), digits=None).alias("running_gwh"),
    )


def annual_renewables(readings: DataFrame) -> DataFrame:
    """National renewable output per year / 1000, pumping included (it lowers the figure)."""
    return readings.groupBy(F.year("ts").cast("int").alias("year")).agg(
        X.to_gwh(F.sum(X.renewable_production(include_pumping=True)), digits=None).alias("renewable_gwh"),
        F.count(F.lit(1)).alias("readings"),
    )


def overshoot_day(readings: DataFrame) -> DataFrame:
    """Per year, the first day on which running national consumption reaches the year's
    renewable output (pumping included). Years that never reach it give no row.

    The readings are read once, into one row per day with both sums. The target is one row
    per year, so the join on year is tiny; the threshold is a filter after it.
    """
    daily = runtime.cut_lineage(readings.groupBy(X.day_of("ts").alias("ts")).agg(
        F.sum("consumption").alias("consumption"),
        F.sum(X.renewable_production(include_pumping=True)).alias("renewable")))
    targets = daily.groupBy(F.year("ts").cast("int").alias("year")).agg(
        X.to_gwh(F.sum("renewable"), digits=None).alias("target_gwh"))
    running = year_to_date(daily).select("year", "day", "running_gwh")
    crossed = join_threshold(running, targets)
    return crossed.groupBy("year", "target_gwh").agg(
        F.min("day").alias("overshoot_day"), F.min("running_gwh").alias("running_gwh")
    ).select("year", "overshoot_day", "target_gwh", "running_gwh")

