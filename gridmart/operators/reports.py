"""Further reports on the readings: peaks, completeness, energy mix, exchanges, load shapes,
demand peaks, national balance, zone trends and weather sensitivity.

Each report is one or two hash aggregations with map-side combining; wide results are
aggregated once per group and only then unpivoted, so no reading is copied once per
source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart import runtime, schema
from gridmart.functions import expressions as X
from gridmart.operators import star


def _unpivot_sources(wide: DataFrame, keys: Sequence[str], fields: Sequence[str],
                     sources: Sequence[str] = schema.SOURCES) -> DataFrame:
    """Turn ``<field>_<source>`` columns into one row per source with columns ``fields``."""
    entries = [
        F.struct(F.lit(s).alias("source"), *[F.col(f"{f}_{s}").alias(f) for f in fields]) for s in sources
    ]
    return wide.select(*keys, F.explode(F.array(*entries)).alias("e")).select(*keys, "e.*")


def region_peaks(readings: DataFrame, sources: Sequence[str] = schema.SOURCES) -> DataFrame:
    """All-time peak of each source per region code, with the earliest time it was reached.

    The smallest ``(-output, ts)`` pair per region is the peak at its earliest time, so
    one aggregation pass finds both.
    """
    wide = readings.groupBy("region_code").agg(
        *[F.min(F.struct((-F.col(s)).alias("neg"), F.col("ts").alias("ts"))).alias(f"best_{s}") for s in sources]
    )
    wide = wide.select(
        "region_code",
        *[(-F.col(f"best_{s}.neg")).cast("bigint").alias(f"peak_{s}") for s in sources],
        *[F.col(f"best_{s}.ts").alias(f"peak_ts_{s}") for s in sources],
    )
    return _unpivot_sources(wide, ["region_code"], ["peak", "peak_ts"], sources)


def daily_reading_counts(history: DataFrame) -> DataFrame:
    """Completeness per region and day: rows, distinct times, missing and zero consumption."""
    return history.groupBy(X.day_of("ts").alias("day"), "region_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ts").alias("distinct_times"),
        F.count(F.when(F.col("consumption").isNull(), 1)).alias("null_consumption"),
        F.count(F.when(F.col("consumption") == 0, 1)).alias("zero_consumption"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def consumption_quantiles(readings: DataFrame, quantiles: Sequence[float] = (0.5, 0.95),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of consumption per month and region code (rank error about
    ``1 / accuracy`` of the group size), with exact count, min and max.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    tasks, so a hot region needs no sort of its readings.
    """
    q = readings.groupBy(X.month_start("ts").alias("month_start"), "region_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("consumption", list(quantiles), accuracy).alias("q"),
        F.min("consumption").alias("min_consumption"),
        F.max("consumption").alias("max_consumption"),
    )
    return q.select(
        "month_start", "region_code", "readings",
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95"),
        F.col("min_consumption").cast("bigint").alias("min_consumption"),
        F.col("max_consumption").cast("bigint").alias("max_consumption"),
    )


def monthly_energy_mix(readings: DataFrame, sources: Sequence[str] = schema.SOURCES) -> DataFrame:
    """Each source's monthly output / 1000 and its % share of the six-source total."""
    wide = readings.groupBy(X.month_start("ts").alias("month_start"), "region_code").agg(
        *[F.sum(s).alias(f"sum_{s}") for s in sources]
    )
    total = X.row_sum([f"sum_{s}" for s in sources])
    wide = wide.select(
        "month_start", "region_code",
        *[X.to_gwh(f"sum_{s}", digits=None).alias(f"output_gwh_{s}") for s in sources],
        *[X.safe_ratio(f"sum_{s}", total).alias(f"share_{s}") for s in sources],
    )
    return _unpivot_sources(wide, ["month_start", "region_code"], ["output_gwh", "share"], sources)


def renewable_share_yearly(readings: DataFrame) -> DataFrame:
    """Per region code and year: consumption, renewable output (no pumping) and its % share."""
    y = readings.groupBy(F.year("ts").cast("int").alias("year"), "region_code").agg(
        F.sum("consumption").alias("c"), F.sum(X.renewable_production(include_pumping=False)).alias("r")
    )
    return y.select(
        "year", "region_code", X.to_gwh("c", digits=None).alias("consumption_gwh"),
        X.to_gwh("r", digits=None).alias("renewable_gwh"), X.safe_ratio("r", "c").alias("renewable_share"),
    )


def net_exchange_monthly(readings: DataFrame) -> DataFrame:
    """Monthly net, imported and exported physical exchanges per region code."""
    ex = F.col("exchanges")
    m = readings.groupBy(X.month_start("ts").alias("month_start"), "region_code").agg(
        F.sum(ex).alias("net"),
        F.coalesce(F.sum(F.when(ex > 0, ex)), F.lit(0)).alias("imports"),
        F.coalesce(F.sum(F.when(ex < 0, ex)), F.lit(0)).alias("exports"),
        F.count(F.when(ex.isNull(), 1)).alias("missing"),
    )
    return m.select(
        "month_start", "region_code", X.to_gwh("net", digits=None).alias("net_gwh"),
        X.to_gwh("imports", digits=None).alias("import_gwh"), X.to_gwh("exports", digits=None).alias("export_gwh"),
        "missing",
    )


def hourly_load_profile(readings: DataFrame) -> DataFrame:
    """Readings, mean and peak consumption per region code, season and hour of day."""
    return readings.groupBy(
        "region_code", X.season_of(F.month("ts")).alias("season"), F.hour("ts").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("consumption").alias("avg_consumption"),
        F.max("consumption").cast("bigint").alias("max_consumption"),
    )


def peak_demand_days(readings: DataFrame, k: int = 3) -> DataFrame:
    """Per region code and year, the ``k`` days with the highest single reading."""
    days = readings.groupBy("region_code", X.day_of("ts").alias("day")).agg(
        F.min(F.struct((-F.col("consumption")).alias("neg"), F.col("ts").alias("ts"))).alias("best")
    ).select(
        "region_code", "day", F.year("day").cast("int").alias("year"),
        (-F.col("best.neg")).cast("bigint").alias("day_peak"), F.col("best.ts").alias("peak_ts"),
    )
    w = Window.partitionBy("year", "region_code").orderBy(F.col("day_peak").desc(), F.col("day").asc())
    ranked = days.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("year", "region_code", "rank", "day", "day_peak", "peak_ts")


def national_daily_balance(readings: DataFrame) -> DataFrame:
    """National daily sums of consumption, each source, pumping and exchanges."""
    cols = ["consumption", "thermal", "nuclear", "wind", "solar", "hydro", "bio", "pumping", "exchanges"]
    d = readings.groupBy(X.day_of("ts").alias("day")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols],
        F.countDistinct("region_code").alias("regions"),
    )
    return d.select("day", *cols, X.total_production(include_pumping=False).alias("production"), "regions")


def zone_monthly_consumption(readings: DataFrame) -> DataFrame:
    """Monthly consumption per zone / 1000, beside the same month a year earlier."""
    m = readings.groupBy(X.month_start("ts").alias("month_start"), X.zone_of("region").alias("zone")).agg(
        X.to_gwh(F.sum("consumption"), digits=None).alias("consumption_gwh")
    )
    prev = m.select(
        F.add_months("month_start", 12).alias("month_start"), "zone", F.col("consumption_gwh").alias("previous_year_gwh")
    )
    j = m.join(prev, ["month_start", "zone"], "left")
    change = F.when(
        F.col("previous_year_gwh") != 0,
        F.lit(100.0) * (F.col("consumption_gwh") - F.col("previous_year_gwh")) / F.col("previous_year_gwh"),
    )
    return j.select("month_start", "zone", "consumption_gwh", "previous_year_gwh", change.alias("change_pct"))


def coverage_imputation_audit(readings: DataFrame, sources: Sequence[str] = schema.SOURCES) -> DataFrame:
    """Per year, region code and source: coverage ratios published versus imputed."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for s in sources:
        given = F.col(f"coverage_{s}")
        aggs += [
            F.count(given).alias(f"published_{s}"),
            F.count(F.when(given.isNull() & (F.col("consumption") == 0), 1)).alias(f"imputed_zero_{s}"),
            F.count(F.when(given.isNull() & (F.col("consumption") != 0), 1)).alias(f"imputed_ratio_{s}"),
        ]
    wide = readings.groupBy(F.year("ts").cast("int").alias("year"), "region_code").agg(*aggs)
    out = _unpivot_sources(wide, ["year", "region_code", "readings"],
                           ["published", "imputed_zero", "imputed_ratio"], sources)
    return out.select("year", "region_code", "source", "readings", "published", "imputed_zero", "imputed_ratio")


def daily_region_consumption(readings: DataFrame) -> DataFrame:
    """Consumption summed per day and region code, all natures and labels together."""
    return readings.groupBy(X.day_of("ts").alias("day"), "region_code").agg(
        F.sum("consumption").alias("consumption"), F.count(F.lit(1)).alias("readings")
    )


def temperature_sensitivity(readings: DataFrame, weather: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Per region code, the least-squares line of daily consumption on mean temperature over
    days colder than ``threshold``: slope (MW per °C), intercept, days used and r²."""
    daily = daily_region_consumption(readings).select("day", "region_code", "consumption")
    temps = weather.groupBy("day", "region_code").agg(F.avg("tmean").alias("t")).where(F.col("t").isNotNull())
    pairs = daily.join(temps, ["day", "region_code"], "inner").where(F.col("t") < F.lit(threshold))
    y, x = F.col("consumption").cast("double"), F.col("t")
    fit = pairs.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("days"),
        F.var_pop(x).alias("vx"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )
    return fit.where((F.col("days") >= 2) & (F.col("vx") > 0)).select("region_code", "days", "slope", "intercept", "r2")


def weather_corrected_consumption(readings: DataFrame, weather: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Daily consumption per region code as it would have been at the day's normal temperature.

    Normal is the mean over all years of the region's temperature on the same month and day. The region's
    slope (``temperature_sensitivity``) applies to degrees below ``threshold`` only; ``corrected`` is NULL
    without a temperature, a normal one or a slope.
    """
    days = daily_region_consumption(readings).select("day", "region_code", "consumption")
    temps = runtime.cut_lineage(weather.groupBy("day", "region_code").agg(F.avg("tmean").alias("tmean")).where(
        "tmean is not null").withColumn("of_year", F.date_format("day", "MM-dd")))
    normal = temps.groupBy("region_code", "of_year").agg(F.avg("tmean").alias("normal_tmean"))
    slopes = star.broadcast_if_small(temperature_sensitivity(readings, weather, threshold).select("region_code", "slope"))
    cold = lambda t: F.when(F.col(t).isNotNull(), F.least(F.col(t), F.lit(threshold)))
    joined = days.withColumn("of_year", F.date_format("day", "MM-dd")).join(
        temps.drop("of_year"), ["day", "region_code"], "left").join(normal, ["region_code", "of_year"], "left").join(
        slopes, "region_code", "left")
    corrected = F.col("consumption") - F.col("slope") * (cold("tmean") - cold("normal_tmean"))
    return joined.select("day", "region_code", "consumption", "tmean", "normal_tmean", corrected.alias("corrected"))


def daily_with_weather(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily rows beside the same day's temperature rows; days without weather keep NULLs."""
    return daily.select("day", "region_code", "region", "nature", "consumption").join(
        weather.select("day", "region_code", "tmin", "tmax", "tmean"), ["day", "region_code"], "left"
    ).select("day", "region_code", "region", "nature", "consumption", "tmin", "tmax", "tmean")


def weather_gaps(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Region-days with readings but no temperature row at all."""
    days = daily_region_consumption(readings).select("day", "region_code", "readings")
    present = weather.select("day", "region_code")
    return days.join(present, ["day", "region_code"], "left_anti")


def peak_hour_by_season(readings: DataFrame) -> DataFrame:
    """Per region code and season, the hour of day with the highest mean consumption
    (earliest hour on ties), from the hourly load profile."""
    profile = hourly_load_profile(readings)
    w = Window.partitionBy("region_code", "season").orderBy(F.col("avg_consumption").desc(), F.col("hour").asc())
    best = profile.withColumn("__rank", F.row_number().over(w)).where("__rank = 1")
    return best.select("region_code", "season", F.col("hour").alias("peak_hour"), "avg_consumption", "readings")


def heating_degree_days_monthly(readings: DataFrame, weather: DataFrame, base: float = 18.0) -> DataFrame:
    """Heating degree days per region code and month (sum over days of ``base`` minus the
    day's mean temperature, when positive) beside the month's consumption.

    Repeated temperature rows of a region-day are averaged first, so a second delivery
    does not count a day twice. Only days with a temperature count, in both figures of the ratio:
    ``consumption_gwh`` is the whole month's, ``gwh_per_degree_day`` that of the days with weather.
    """
    days = weather.groupBy("day", "region_code").agg(F.avg("tmean").alias("t")).where(F.col("t").isNotNull())
    hdd = days.groupBy(X.month_start("day").alias("month_start"), "region_code").agg(
        F.sum(F.greatest(F.lit(base) - F.col("t"), F.lit(0.0))).alias("heating_degree_days"),
        F.count(F.lit(1)).alias("weather_days"),
    )
    daily = readings.groupBy(X.day_of("ts").alias("day"), "region_code").agg(F.sum("consumption").alias("consumption"))
    daily = daily.join(days.select("day", "region_code", F.lit(True).alias("measured")), ["day", "region_code"], "left")
    cons = daily.groupBy(X.month_start("day").alias("month_start"), "region_code").agg(
        X.to_gwh(F.sum("consumption"), digits=None).alias("consumption_gwh"),
        X.to_gwh(F.sum(F.when(F.col("measured"), F.col("consumption"))), digits=None).alias("measured_gwh"))
    j = cons.join(hdd, ["month_start", "region_code"], "inner")
    return j.select(
        "month_start", "region_code", "heating_degree_days", "weather_days", "consumption_gwh",
        F.when(F.col("heating_degree_days") > 0,
               F.col("measured_gwh") / F.col("heating_degree_days")).alias("gwh_per_degree_day"),
    )
