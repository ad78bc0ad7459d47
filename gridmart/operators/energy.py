"""Energy from power readings that are not evenly spaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.functions import expressions as X

MAX_GAP_HOURS = 6.0


def daily_energy(readings: DataFrame, max_gap_hours: float = MAX_GAP_HOURS) -> DataFrame:
    """Energy consumed and produced per region code and day, in MWh, with the hours it is known for.

    Power runs in a straight line between successive readings at most ``max_gap_hours`` (24 or less) apart and is
    unknown over longer gaps; a stretch across midnight is divided there. ``readings`` holds one row per region
    code and time. Readings are paired within each day, which also gets the next day's first reading, so no
    region's whole history is sorted in one task.
    """
    if not 0 < max_gap_hours <= 24:
        raise ValueError("max_gap_hours must be above 0 and at most 24")
    production = sum((F.coalesce(s, F.lit(0)) for s in ("thermal", "nuclear", "solar", "hydro", "bio", "wind")), F.lit(0))
    points = runtime.cut_lineage(readings.select(
        "region_code", X.day_of("ts").alias("day"), X.wall_clock_as_utc("ts").alias("at"),
        F.col("consumption").cast("double").alias("consumption"), production.cast("double").alias("production")))
    first = points.groupBy("region_code", "day").agg(
        F.min(F.struct("at", "consumption", "production")).alias("p")).select(
        "region_code", F.date_sub("day", 1).alias("day"), "p.*", F.lit(True).alias("next_day"))
    in_day = Window.partitionBy("region_code", "day").orderBy("at")
    later = F.lead(F.struct("at", "consumption", "production", "next_day")).over(in_day)
    pairs = points.withColumn("next_day", F.lit(False)).unionByName(first).withColumn("later", later).where(
        "not next_day and later is not null")
    hours = X.hours_between("at", "later.at")
    midnight = X.wall_clock_as_utc(F.date_add("day", 1).cast("timestamp_ntz"))
    before = F.when(F.col("later.next_day"), X.hours_between("at", midnight)).otherwise(F.col("hours"))
    pairs = pairs.withColumn("hours", hours).where(F.col("hours") <= max_gap_hours).withColumn("before", before)

    def energy(of: str, start: Column, end: Column) -> Column:
        """Area under the line between two times, in hours after the first reading."""
        slope = (F.col(f"later.{of}") - F.col(of)) / F.col("hours")
        return (end - start) * (F.col(of) + slope * (start + end) / 2)

    def part(day: Column, start: Column, end: Column) -> Column:
        return F.struct(day.alias("day"), (end - start).alias("hours"), energy("consumption", start, end).alias("consumed"),
                        energy("production", start, end).alias("produced"))

    parts = pairs.select("region_code", F.explode(F.array(
        part(F.col("day"), F.lit(0.0), F.col("before")),
        part(F.date_add("day", 1), F.col("before"), F.col("hours")))).alias("p")).where("p.hours > 0")
    return parts.groupBy("p.day", "region_code").agg(
        F.sum("p.hours").alias("hours"), F.sum("p.consumed").alias("consumption_mwh"),
        F.sum("p.produced").alias("production_mwh"))
