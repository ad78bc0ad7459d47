"""The star schema: time, geography and temperature dimensions and the daily fact.

Dimensions are small by construction (one row per observed day, per region code and
label, per whole degree). Callers pass them through ``broadcast_if_small`` once, which
stores them, checks their size and hints a broadcast only under the bound; past it the
joins fall back to shuffle joins. Surrogate ids are dense numbers in natural-key order,
so dimensions and fact must be rebuilt together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart import runtime, schema
from gridmart.functions import expressions as X

# Largest dimension we broadcast; the time dimension of a century of days fits easily.
DIMENSION_MAX_ROWS = 200_000

FACT_COLUMNS = (
    "time_id", "geography_id", "temperature_id", "date", "region", "consumption_gwh", "production_gwh",
    "coverage", "thermal_gwh", "nuclear_gwh", "solar_gwh", "hydro_gwh", "bio_gwh", "wind_gwh", "pumping_gwh",
    "exchanges_gwh", "renewable_gwh", *schema.COVERAGE_COLUMNS, "degree", "tmin", "tmax", "tmean",
)


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS, store: bool = True) -> DataFrame:
    """``df`` hinted for broadcast when it holds at most ``max_rows`` rows, else unhinted.

    With ``store``, ``df`` is first materialized in the shared checkpoint folder, so the
    count and the join read the same stored rows and the lineage stops here; pass
    ``store=False`` when ``df`` is already cheap to recompute (read from a stored table).
    """
    stored = runtime.cut_lineage(df) if store else df
    small = stored.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(stored) if small else stored


def surrogate_key(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Dense ids 1, 2, … in ``order``, numbered without moving all rows into one task.

    Rows are range-partitioned on ``order`` and stored once (so partition membership is
    fixed); each partition numbers its own rows, and a prefix sum over the per-partition
    counts (one row per partition, a proven bound) gives each partition its offset.
    """
    ranged = runtime.cut_lineage(df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    local = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    numbered = ranged.join(F.broadcast(offsets), "__part").withColumn(
        name, (local + F.col("__offset")).cast("bigint"))
    return numbered.drop("__part", "__offset")


def distinct_days(rows: DataFrame) -> DataFrame:
    """Distinct days of readings (``ts``) or of daily rows (``day``)."""
    day = F.col("day") if "day" in rows.columns else X.day_of("ts")
    return rows.select(day.alias("date")).distinct()


def build_dim_time(rows: DataFrame) -> DataFrame:
    """Calendar attributes of every day that has a reading; days without readings get no row.

    ``rows`` may be readings or the daily table, which holds the same days and is far
    smaller to scan."""
    readings = rows
    days = surrogate_key(distinct_days(readings), "time_id", F.col("date").asc_nulls_last())
    return days.select(
        "time_id",
        "date",
        F.dayofmonth("date").cast("int").alias("day_of_month"),
        F.month("date").cast("int").alias("month"),
        F.year("date").cast("int").alias("year"),
        F.quarter("date").cast("int").alias("quarter"),
        X.season_of(F.month("date")).alias("season"),
        X.french_month_name(F.month("date")).alias("month_name"),
        X.weekday_sunday_zero("date").alias("weekday"),
        X.english_weekday_name("date").alias("weekday_name"),
        X.weekday_sunday_zero("date").isin(0, 6).alias("is_weekend"),
    )


def build_dim_geography(readings: DataFrame) -> DataFrame:
    """One row per (region code, label) seen, with country, zone and a dense id.

    Labels are kept as given, so a code with two spellings gets two rows; the quality
    checks report such codes. ``readings`` may also be the daily table.
    """
    pairs = readings.select("region_code", "region").distinct()
    keyed = surrogate_key(pairs, "geography_id", F.col("region_code").asc_nulls_last(),
                          F.col("region").asc_nulls_last())
    return keyed.select(
        "geography_id", F.lit(schema.COUNTRY).alias("country"), X.zone_of("region").alias("zone"),
        "region_code", "region",
    )


def degree_of(tmean: Column | str) -> Column:
    """Whole degree of a mean temperature, half away from zero, negative zero as 0."""
    return X.rnd(tmean, 0)


def build_dim_temperature(weather: DataFrame) -> DataFrame:
    """One row per whole degree of daily mean temperature: extremes, mean and comfort band.

    The mean is summed as an exact decimal of the readings, so the band of a
    bucket does not depend on the order rows are added in.
    """
    buckets = weather.groupBy(degree_of("tmean").alias("degree")).agg(
        F.min("tmin").alias("tmin_low"),
        F.max("tmax").alias("tmax_high"),
        (F.sum(F.col("tmean").cast("decimal(30,10)")).cast("double") / F.count("tmean").cast("double"))
        .alias("tmean_avg"),
    )
    keyed = surrogate_key(buckets, "temperature_id", F.col("degree").asc_nulls_last())
    return keyed.select(
        "temperature_id", "degree", "tmin_low", "tmax_high", "tmean_avg",
        X.temperature_band("tmean_avg").alias("band"),
    )


def lookup_keys(daily: DataFrame, dim_time: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Attach time and geography ids by inner joins on date and region code."""
    with_time = daily.join(dim_time.select(F.col("date").alias("day"), "time_id"), "day", "inner")
    return with_time.join(dim_geography.select("region_code", "geography_id"), "region_code", "inner")


def attach_weather(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join of the day's temperatures; days with no weather keep NULL temperatures."""
    return daily.join(weather.select("day", "region_code", "tmin", "tmax", "tmean"), ["day", "region_code"], "left")


def lookup_degree(df: DataFrame, dim_temperature: DataFrame) -> DataFrame:
    """Attach the temperature id of the rounded mean temperature (left join)."""
    dim = dim_temperature.select("temperature_id", F.col("degree"))
    return df.join(dim, degree_of(df["tmean"]) == dim["degree"], "left")


def build_fact_daily(daily: DataFrame, weather: DataFrame, dim_time: DataFrame, dim_geography: DataFrame,
                     dim_temperature: DataFrame) -> DataFrame:
    """The star fact: daily GWh per region with dimension ids and the day's own temperatures.

    GWh figures are daily MW sums / 1000 rounded to 2 places. Renewables and coverage
    are derived from the rounded figures.
    """
    keyed = lookup_keys(daily, dim_time, dim_geography)
    joined = lookup_degree(attach_weather(keyed, weather), dim_temperature)
    gwh = {f"{c}_gwh": X.to_gwh(c) for c in ("consumption", "thermal", "nuclear", "solar", "hydro", "bio",
                                             "wind", "pumping", "exchanges")}
    gwh["production_gwh"] = X.to_gwh(X.total_production(include_pumping=False))
    fact = joined.withColumns(gwh)
    fact = fact.withColumns({
        "renewable_gwh": X.rnd(X.row_sum(["solar_gwh", "hydro_gwh", "bio_gwh", "wind_gwh"]), 2),
        "coverage": F.when(F.col("consumption_gwh") != 0,
                           X.rnd(F.lit(100.0) * F.col("production_gwh") / F.col("consumption_gwh"), 2)),
        "date": F.col("day"),
    })
    return fact.select(*FACT_COLUMNS)


def star_join(fact: DataFrame, dim_time: DataFrame, dim_geography: DataFrame,
              dim_temperature: DataFrame) -> DataFrame:
    """Fact rows with the attributes of their dimensions: inner for time and geography,
    left for temperature (facts without weather keep a NULL band)."""
    t = dim_time.select("time_id", "year", "month", "month_name", "season", "weekday", "weekday_name",
                        "is_weekend")
    g = dim_geography.select("geography_id", "zone", "country")
    b = dim_temperature.select("temperature_id", "band")
    return fact.join(t, "time_id", "inner").join(g, "geography_id", "inner").join(b, "temperature_id", "left")


def flat_star(fact: DataFrame, dim_time: DataFrame, dim_geography: DataFrame, dim_temperature: DataFrame) -> DataFrame:
    """The star schema as one wide table: every fact row once, with its dimensions' attributes instead of ids.

    Region code and label are those of the geography dimension; facts without weather have no degree and band.
    """
    figures = fact.select("time_id", "geography_id", "temperature_id", "date", "consumption_gwh", "production_gwh",
                          "renewable_gwh", "coverage", "tmean")
    wide = (figures.join(dim_time.drop("date"), "time_id").join(dim_geography, "geography_id")
            .join(dim_temperature, "temperature_id", "left"))
    return wide.select(
        "date", "year", "month", "month_name", "season", "weekday_name", "is_weekend", "country", "zone", "region_code",
        "region", "degree", "band", "tmean", "consumption_gwh", "production_gwh", "renewable_gwh", "coverage")
