"""Runnable jobs: each takes a session and the folder holding the raw tables, and returns
the result as a DataFrame (lazy unless the job has to store tables on the way).

Jobs that build warehouse tables write them under a run folder of their own inside the
shared storage folder (see ``gridmart.runtime``) and return the stored table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import runtime, schema
from gridmart.functions import expressions as X
from gridmart.operators import (analyses, cleaning, cube_parts, cubes, daily, energy, fact_changes, forecast,
                                incremental, quality, region_days, repair, reports, run_summaries, runs, star)
from gridmart.plans import inputs, publishing, views, warehouse
from gridmart.sources import readers, sinks
from gridmart.streaming import live


def _stored(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as table ``name`` of a fresh run folder and return the stored copy."""
    path = os.path.join(runtime.new_run_dir(spark, name), name)
    sinks.publish_table(df, path, partition_by)
    return readers.read_table(spark, path).select(*df.columns)


# Staging and cleaning -------------------------------------------------------------------

def run_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw history (drop publisher columns, parse wind, drop rows without consumption)."""
    return _stored(spark, inputs.staged_history(spark, data_dir), "staged_history")


def run_repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per region and time; the rows of conflicting readings are stored beside the result."""
    root = runtime.new_run_dir(spark, "repair_history")
    staged = inputs.staged_history(spark, data_dir)
    target = os.path.join(root, "repaired_history")
    sinks.publish_table(incremental.with_month(repair.repair_history(staged), "ts"), target, [incremental.MONTH])
    repaired = readers.read_table(spark, target).drop(incremental.MONTH)
    sinks.publish_table(repair.conflicting_rows(staged, repaired), os.path.join(root, "conflicting_readings"))
    return repaired


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings, with the region peaks aggregated first and broadcast after a size
    check, so the readings are never shuffled on the (skewed) region key."""
    staged = inputs.staged_history(spark, data_dir)
    peaks = star.broadcast_if_small(cleaning.region_peaks_wide(cleaning.zero_filled_readings(staged)))
    return cleaning.clean_readings(staged, peaks=peaks)


def run_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings: zero-filled outputs, imputed coverage, load factors against region peaks."""
    return _stored(spark, _cleaned(spark, data_dir), "readings")


def run_build_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily table: cleaned readings summed and averaged per day, region code, label and nature."""
    return _stored(spark, daily.build_daily(_cleaned(spark, data_dir)), "daily")


def run_stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged temperatures, region code as text."""
    return _stored(spark, inputs.staged_weather(spark, data_dir), "staged_weather")


def run_stage_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged live rows: keyed, zero-filled, pumping parsed, stamped with status and load time."""
    return _stored(spark, inputs.staged_live(spark, data_dir), "staged_live")


# Analyses -------------------------------------------------------------------------------

def run_monthly_stats(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Monthly production and consumption statistics per region label for one year."""
    return analyses.monthly_stats(inputs.filled_readings(spark, data_dir), year=year)


def run_pivot_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily consumption with one column per mainland region."""
    return analyses.pivot_daily(inputs.consumed_readings(spark, data_dir))


def run_rolling_consumption(spark: SparkSession, data_dir: str, start: str = "2024-02-15",
                            end: str = "2024-03-15") -> DataFrame:
    """Trailing 30-day consumption per region label within a period."""
    return analyses.rolling_consumption(inputs.consumed_readings(spark, data_dir), start, end)


def _daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table's key and consumption; the only columns the swing reports read."""
    readings = cleaning.zero_filled_readings(inputs.staged_history(spark, data_dir))
    return daily.build_daily(readings, ratios=())


def run_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each label's daily consumption."""
    return analyses.daily_change(_daily_consumption(spark, data_dir))


def run_largest_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest day-over-day changes in daily consumption."""
    return analyses.largest_swings(_daily_consumption(spark, data_dir), k=20)


def run_year_to_date_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running national consumption from 1 January, day by day."""
    return analyses.year_to_date(inputs.consumed_readings(spark, data_dir))


def run_annual_renewables(spark: SparkSession, data_dir: str) -> DataFrame:
    """National renewable output per year, pumping included."""
    return analyses.annual_renewables(inputs.filled_readings(spark, data_dir))


def run_overshoot_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the day running consumption reaches the year's renewable output."""
    return analyses.overshoot_day(inputs.filled_readings(spark, data_dir))


def run_forecast_consumption(spark: SparkSession, data_dir: str, cutoff: str = forecast.CUTOFF) -> DataFrame:
    """Readings from the cutoff on beside a forecast learned from earlier ones."""
    return forecast.forecast_consumption(inputs.consumed_readings(spark, data_dir), cutoff)


def run_publish_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star warehouse, run the ten analyses on its tables and write their results in reading order."""
    root = runtime.new_run_dir(spark, "publish_analyses")
    tables = warehouse.load_tables(spark, warehouse.build_star(spark, data_dir, root))
    return publishing.publish_analyses(tables, os.path.join(root, "results"))


# Star schema ----------------------------------------------------------------------------

def _star_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Daily rows for the fact (sums and coverage means), stored once; staged weather; and
    the three dimensions, the day and region ones derived from the small daily table."""
    filled = inputs.filled_readings(spark, data_dir)
    daily_rows = runtime.cut_lineage(
        daily.build_daily(cleaning.impute_coverage(filled), ratios=schema.COVERAGE_COLUMNS))
    return {
        "daily": daily_rows,
        "weather": inputs.staged_weather(spark, data_dir),
        "dim_time": star.build_dim_time(daily_rows),
        "dim_geography": star.build_dim_geography(daily_rows),
        "dim_temperature": star.build_dim_temperature(inputs.weather(spark, data_dir)),
    }


def star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three dimensions, size-checked for broadcasting, and the fact built on them. Their ids
    stay fixed because they number stored rows, so the dimensions need no storing of their own."""
    t = _star_inputs(spark, data_dir)
    dims = {k: star.broadcast_if_small(t[k], store=False) for k in ("dim_time", "dim_geography", "dim_temperature")}
    fact = star.build_fact_daily(t["daily"], t["weather"], dims["dim_time"], dims["dim_geography"],
                                 dims["dim_temperature"])
    return {**dims, "fact_daily": fact}


def _star(spark: SparkSession, data_dir: str) -> DataFrame:
    t = star_tables(spark, data_dir)
    return star.star_join(t["fact_daily"], t["dim_time"], t["dim_geography"], t["dim_temperature"])


def run_build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension of the observed reading days."""
    return _stored(spark, star.build_dim_time(inputs.staged_history(spark, data_dir)), "dim_time")


def run_build_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geography dimension of the region codes and labels seen."""
    return _stored(spark, star.build_dim_geography(inputs.staged_history(spark, data_dir)), "dim_geography")


def run_build_dim_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature dimension: one row per whole degree of daily mean temperature."""
    return _stored(spark, star.build_dim_temperature(inputs.weather(spark, data_dir)), "dim_temperature")


def run_build_fact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star fact, built together with its dimensions so the ids agree."""
    return _stored(spark, star_tables(spark, data_dir)["fact_daily"], "fact_daily")


def run_publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer staged data, cleaned readings and the flat star schema as named SQL views; returns ``star_view``."""
    views.publish_input_views(spark, data_dir)
    t = star_tables(spark, data_dir)
    flat = star.flat_star(t["fact_daily"], t["dim_time"], t["dim_geography"], t["dim_temperature"])
    sinks.publish_view(flat, "star_view")
    return spark.table("star_view")


def run_star_cuboid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and coverage by month, zone and band at eight grouping levels."""
    return cubes.star_cuboid(_star(spark, data_dir))


def run_consumption_by_band_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily consumption per zone, season and temperature band."""
    return cubes.consumption_by_band_season(_star(spark, data_dir))


def run_weekday_consumption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily consumption per weekday and zone."""
    return cubes.weekday_consumption_profile(_star(spark, data_dir))


# Cubes and runs -------------------------------------------------------------------------

def run_consumption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption totals at six nested levels, grand total included."""
    return cubes.consumption_rollup(inputs.consumed_readings(spark, data_dir))


def run_consumption_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption totals at five nested levels, no grand total."""
    return cubes.consumption_grouping_sets(inputs.consumed_readings(spark, data_dir))


def run_consumption_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption totals for all 32 combinations of the five levels."""
    return cubes.consumption_cube(inputs.consumed_readings(spark, data_dir))


def run_update_consumption_cube(spark: SparkSession, data_dir: str, delivered: str = "2024-12-01") -> DataFrame:
    """The whole consumption cube from stored monthly parts: those of the history before the month ``delivered``,
    to which that month is added as a delivery of its own."""
    target = os.path.join(runtime.new_run_dir(spark, "update_consumption_cube"), "cube_parts")
    readings, month = inputs.consumed_readings(spark, data_dir), dt.date.fromisoformat(delivered)
    cube_parts.refresh(spark, readings.where(F.col("ts") < X.ntz_literal(month)), target)
    cube_parts.refresh(spark, readings, target, [month])
    return cube_parts.read_totals(spark, target)


def run_rising_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of two or more strictly rising consumption readings per region label."""
    return runs.rising_runs(inputs.consumed_readings(spark, data_dir))


def run_update_rising_runs(spark: SparkSession, data_dir: str, delivered: str = "2024-12-01") -> DataFrame:
    """Every rising run, from stored day summaries: those of the history before the day ``delivered``, to which
    the later days are added as a delivery of their own."""
    target = os.path.join(runtime.new_run_dir(spark, "update_rising_runs"), "run_summaries")
    readings, day = inputs.consumed_readings(spark, data_dir), dt.date.fromisoformat(delivered)
    run_summaries.refresh(spark, readings, target, end=day)
    run_summaries.refresh(spark, readings, target, start=day)
    return run_summaries.read_runs(spark, target)


def run_longest_rising_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three longest runs of strictly rising consumption, with their values."""
    return runs.longest_rising_runs(inputs.consumed_readings(spark, data_dir), k=3)


# Reports --------------------------------------------------------------------------------

def run_region_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time peak output per region code and source, with its earliest time."""
    return reports.region_peaks(inputs.filled_readings(spark, data_dir))


def run_daily_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of the history per region and day."""
    return reports.daily_reading_counts(inputs.history(spark, data_dir))


def run_consumption_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of consumption per region and month."""
    return reports.consumption_quantiles(inputs.consumed_readings(spark, data_dir))


def run_monthly_energy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each source in each region's monthly production."""
    return reports.monthly_energy_mix(inputs.filled_readings(spark, data_dir))


def run_renewable_share_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable production as a share of consumption per region and year."""
    return reports.renewable_share_yearly(inputs.filled_readings(spark, data_dir))


def run_net_exchange_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly imports, exports and net exchanges per region."""
    return reports.net_exchange_monthly(inputs.consumed_readings(spark, data_dir))


def run_hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption by hour of day per region and season."""
    return reports.hourly_load_profile(inputs.consumed_readings(spark, data_dir))


def run_peak_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and year, the three days with the highest single reading."""
    return reports.peak_demand_days(inputs.consumed_readings(spark, data_dir))


def run_national_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """National daily balance of consumption, sources, pumping and exchanges."""
    return reports.national_daily_balance(inputs.filled_readings(spark, data_dir))


def run_zone_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly consumption per zone with its year-on-year change."""
    return reports.zone_monthly_consumption(inputs.consumed_readings(spark, data_dir))


def run_coverage_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published versus imputed coverage ratios per region, year and source."""
    return reports.coverage_imputation_audit(inputs.consumed_readings(spark, data_dir))


def run_temperature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, daily consumption regressed on cold-day mean temperature."""
    return reports.temperature_sensitivity(inputs.consumed_readings(spark, data_dir),
                                           inputs.staged_weather(spark, data_dir))


def run_peak_hour_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and season, the hour of day with the highest mean consumption."""
    return reports.peak_hour_by_season(inputs.consumed_readings(spark, data_dir))


def run_heating_degree_days_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly heating degree days per region beside the month's consumption."""
    return reports.heating_degree_days_monthly(inputs.consumed_readings(spark, data_dir),
                                               inputs.staged_weather(spark, data_dir))


def run_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per region and day in MWh, from readings at any spacing."""
    return energy.daily_energy(repair.repair_history(inputs.staged_history(spark, data_dir)))


def run_weather_corrected_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily consumption per region, corrected to normal temperatures."""
    return reports.weather_corrected_consumption(inputs.consumed_readings(spark, data_dir),
                                                 inputs.staged_weather(spark, data_dir))


def run_daily_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily regional totals beside the day's temperatures."""
    return reports.daily_with_weather(_daily_consumption(spark, data_dir), inputs.staged_weather(spark, data_dir))


def run_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-days with readings but no temperature row."""
    return reports.weather_gaps(inputs.consumed_readings(spark, data_dir), inputs.staged_weather(spark, data_dir))


# Quality checks -------------------------------------------------------------------------

NOT_NULL_CHECKS = {
    "stage_history": ("ts", "region_code", "consumption"),
    "stage_weather": ("day", "region_code", "tmean"),
    "build_dim_time": ("time_id", "date"),
    "build_dim_geography": ("geography_id", "region_code"),
    "build_dim_temperature": ("temperature_id", "degree"),
    "build_fact_daily": ("time_id", "geography_id", "consumption_gwh", "production_gwh"),
}

UNIQUE_CHECKS = {
    "build_dim_time": ("time_id", "date"),
    "build_dim_geography": ("geography_id", "region_code"),
    "build_dim_temperature": ("temperature_id", "degree"),
}


def _checked_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = star_tables(spark, data_dir)
    return {
        "stage_history": inputs.staged_history(spark, data_dir),
        "stage_weather": inputs.staged_weather(spark, data_dir),
        "build_dim_time": t["dim_time"],
        "build_dim_geography": t["dim_geography"],
        "build_dim_temperature": t["dim_temperature"],
        "build_fact_daily": t["fact_daily"],
    }


def run_not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the sixteen declared not-null columns; offending rows are stored and
    the counts are taken from the stored rows, so each table is read once."""
    tables = _checked_tables(spark, data_dir)
    failures_dir = os.path.join(runtime.new_run_dir(spark, "not_null_failures"), "failures")
    failures = sinks.store_failures(quality.not_null_violations(tables, NOT_NULL_CHECKS), failures_dir)
    return quality.failure_counts(failures, NOT_NULL_CHECKS)


def run_dimension_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids and natural keys in the three dimensions."""
    t = _checked_tables(spark, data_dir)
    return quality.dimension_key_duplicates(t, UNIQUE_CHECKS)


def run_orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose time or geography id is missing from its dimension."""
    t = star_tables(spark, data_dir)
    return quality.orphan_fact_keys(t["fact_daily"], t["dim_time"], t["dim_geography"])


def run_invalid_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day versions with a status outside the accepted list."""
    return quality.invalid_status_values(inputs.revisions(spark, data_dir))


def run_duplicate_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-days held more than once by the daily table."""
    return quality.duplicate_day_keys(_daily_consumption(spark, data_dir))


def run_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region codes seen with more than one label spelling, per source table."""
    weather = inputs.weather(spark, data_dir).withColumn("region_code", F.col("region_code").cast("string"))
    return quality.label_conflicts({
        schema.HISTORY_TABLE: inputs.history(spark, data_dir),
        schema.LIVE_TABLE: inputs.live(spark, data_dir),
        schema.WEATHER_TABLE: weather,
    })


def run_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """History readings delivered more than once, exact copies versus conflicting versions."""
    return quality.duplicate_readings(inputs.history(spark, data_dir))


def run_duplicate_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-days with more than one temperature row."""
    return quality.duplicate_weather_days(inputs.weather(spark, data_dir))


def run_quarantine_unparseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw measure texts that cannot be parsed, written to a quarantine table."""
    bad = quality.quarantine_unparseable(inputs.history(spark, data_dir), inputs.live(spark, data_dir))
    return _stored(spark, bad, "quarantine")


def run_live_snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live snapshot, rows the staging will drop or alter."""
    return quality.live_snapshot_quality(inputs.live(spark, data_dir))


# Versioned data and incremental refresh -------------------------------------------------

def _live_store(spark: SparkSession, name: str) -> incremental.LiveStore:
    return incremental.LiveStore(runtime.new_run_dir(spark, name))


def run_latest_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each live reading, upserted into the stored readings table."""
    store = _live_store(spark, "latest_live_readings")
    incremental.refresh_live_daily(spark, inputs.staged_live(spark, data_dir), store)
    return incremental.read_latest_readings(spark, store)


def run_refresh_live_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live daily totals per day and region, maintained from the feed snapshots."""
    store = _live_store(spark, "refresh_live_daily")
    incremental.refresh_live_daily(spark, inputs.staged_live(spark, data_dir), store)
    return incremental.read_live_daily(spark, store)


def run_refresh_current_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily fact: definitive history days and live days, best status winning."""
    root = runtime.new_run_dir(spark, "refresh_current_fact")
    store = incremental.LiveStore(root)
    incremental.refresh_live_daily(spark, inputs.staged_live(spark, data_dir), store)
    target = os.path.join(root, "current_fact")
    history_daily = daily.build_daily(cleaning.impute_coverage(inputs.filled_readings(spark, data_dir)),
                                      ratios=schema.COVERAGE_COLUMNS)
    incremental.refresh_current_fact(spark, history_daily, incremental.read_live_daily(spark, store), target)
    return incremental.read_current_fact(spark, target)


def run_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-fact rows per status with their first and last date."""
    return incremental.status_distribution(run_refresh_current_fact(spark, data_dir))


def run_promote_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-day state after applying the published revisions."""
    target = os.path.join(runtime.new_run_dir(spark, "promote_status"), "day_status")
    incremental.apply_revisions(spark, inputs.revisions(spark, data_dir), target)
    return incremental.read_revision_state(spark, target)


def run_revision_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which published version of each region-day was current from when to when."""
    return incremental.revision_timeline(inputs.revisions(spark, data_dir))


def run_update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every region-day from history, live snapshots and published revisions."""
    store = region_days.RegionDayStore(runtime.new_run_dir(spark, "update_warehouse"))
    region_days.update(spark, cleaning.stage_history(inputs.history(spark, data_dir), keep_new=True),
                       cleaning.stage_live(inputs.live(spark, data_dir), keep_new=True),
                       inputs.revisions(spark, data_dir), store)
    return region_days.read_region_days(spark, store)


def run_publish_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which region-days of the current fact each day's live snapshots and revisions changed, and how."""
    store = fact_changes.ChangeStore(runtime.new_run_dir(spark, "publish_fact_changes"))
    fact_changes.load_history(spark, inputs.staged_history(spark, data_dir), store)
    fact_changes.publish_changes(spark, inputs.staged_live(spark, data_dir), inputs.revisions(spark, data_dir), store)
    return fact_changes.read_changes(spark, store)


def run_merge_live_with_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best version per region-day between live totals and published revisions."""
    live_daily = run_refresh_live_daily(spark, data_dir)
    return incremental.merge_live_with_revisions(live_daily, inputs.revisions(spark, data_dir))


def run_live_vs_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live against history daily consumption for region-days present in both."""
    latest = incremental.latest_readings(inputs.staged_live(spark, data_dir))
    return incremental.live_vs_history_daily(inputs.consumed_readings(spark, data_dir), latest)


def run_live_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much live readings change between their first and latest snapshot."""
    return incremental.live_revision_drift(inputs.staged_live(spark, data_dir))


def run_backfill_daily_range(spark: SparkSession, data_dir: str, first_month: str = "2024-01",
                             last_month: str = "2024-12") -> DataFrame:
    """Build the daily table, then recompute only the months from ``first_month`` to
    ``last_month`` and replace those partitions; returns the rows of that range."""
    target = os.path.join(runtime.new_run_dir(spark, "backfill_daily_range"), "daily")
    warehouse.build_daily_table(spark, data_dir, target)
    warehouse.backfill_daily(spark, data_dir, target, first_month, last_month)
    return warehouse.read_daily_range(spark, target, first_month, last_month)


# Streaming ------------------------------------------------------------------------------

def run_stream_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the staged live table, exactly once, and return the table."""
    root = runtime.new_run_dir(spark, "stream_live_ingest")
    target, checkpoint = os.path.join(root, "staged_live"), os.path.join(root, "checkpoint")
    folder, pattern = live.live_feed(spark, data_dir)
    live.ingest_live(spark, folder, target, checkpoint, pattern).awaitTermination()
    return spark.read.parquet(target).select(*cleaning.STAGED_LIVE_COLUMNS)


def run_watch_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live readings past each region's usual consumption and flag the unusual ones."""
    root = runtime.new_run_dir(spark, "watch_live_feed")
    target, checkpoint = os.path.join(root, "watched"), os.path.join(root, "checkpoint")
    norms = star.broadcast_if_small(live.usual_consumption(inputs.history(spark, data_dir)))
    folder, pattern = live.live_feed(spark, data_dir)
    live.watch_feed(spark, folder, norms, target, checkpoint, pattern).awaitTermination()
    return spark.read.parquet(target)


def run_stream_current_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the live daily table with per-batch upserts."""
    root = runtime.new_run_dir(spark, "stream_current_fact")
    store = incremental.LiveStore(os.path.join(root, "store"))
    folder, pattern = live.live_feed(spark, data_dir)
    live.stream_live_daily(spark, folder, store, os.path.join(root, "checkpoint"), pattern).awaitTermination()
    return incremental.read_live_daily(spark, store)


def run_stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming one-day totals per region with a lateness bound, as stored updates."""
    root = runtime.new_run_dir(spark, "stream_daily_totals")
    target = os.path.join(root, "daily_totals")
    folder, pattern = live.live_feed(spark, data_dir)
    live.stream_daily_totals(spark, folder, target, os.path.join(root, "checkpoint"), pattern).awaitTermination()
    return live.read_daily_totals(spark, target)


# Warehouse ------------------------------------------------------------------------------

def run_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table from the raw inputs, run the declared checks, and report each
    table's row count beside the number of failed checks on it."""
    root = runtime.new_run_dir(spark, "warehouse")
    tables = warehouse.load_tables(spark, warehouse.build(spark, data_dir, root))
    report = warehouse.quality_report(tables, os.path.join(root, "quality_failures"))
    failed = report.groupBy("table_name").agg(F.sum("failures").cast("bigint").alias("failed_checks_rows"))
    return warehouse.table_sizes(tables).join(failed, "table_name", "left").select(
        "table_name", "rows", F.coalesce("failed_checks_rows", F.lit(0)).cast("bigint").alias("check_failures"))


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts of every declared check on a freshly built warehouse; offending rows
    are stored beside it."""
    root = runtime.new_run_dir(spark, "quality_report")
    tables = warehouse.load_tables(spark, warehouse.build(spark, data_dir, root))
    return warehouse.quality_report(tables, os.path.join(root, "quality_failures"))
