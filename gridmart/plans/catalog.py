"""Every job by name, for the command line and the test suite."""

from __future__ import annotations

from gridmart.plans import jobs

JOBS = {
    "stage_history": jobs.run_stage_history,
    "clean_readings": jobs.run_clean_readings,
    "build_daily": jobs.run_build_daily,
    "stage_weather": jobs.run_stage_weather,
    "stage_live": jobs.run_stage_live,
    "monthly_stats": jobs.run_monthly_stats,
    "pivot_daily_consumption": jobs.run_pivot_daily_consumption,
    "rolling_consumption": jobs.run_rolling_consumption,
    "daily_change": jobs.run_daily_change,
    "largest_swings": jobs.run_largest_swings,
    "year_to_date_consumption": jobs.run_year_to_date_consumption,
    "annual_renewables": jobs.run_annual_renewables,
    "overshoot_day": jobs.run_overshoot_day,
    "build_dim_time": jobs.run_build_dim_time,
    "build_dim_geography": jobs.run_build_dim_geography,
    "build_dim_temperature": jobs.run_build_dim_temperature,
    "build_fact_daily": jobs.run_build_fact_daily,
    "star_cuboid": jobs.run_star_cuboid,
    "publish_views": jobs.run_publish_views,
    "consumption_by_band_season": jobs.run_consumption_by_band_season,
    "weekday_consumption_profile": jobs.run_weekday_consumption_profile,
    "consumption_rollup": jobs.run_consumption_rollup,
    "consumption_grouping_sets": jobs.run_consumption_grouping_sets,
    "consumption_cube": jobs.run_consumption_cube,
    "update_consumption_cube": jobs.run_update_consumption_cube,
    "rising_runs": jobs.run_rising_runs,
    "update_rising_runs": jobs.run_update_rising_runs,
    "longest_rising_runs": jobs.run_longest_rising_runs,
    "region_peaks": jobs.run_region_peaks,
    "daily_reading_counts": jobs.run_daily_reading_counts,
    "consumption_quantiles_approx": jobs.run_consumption_quantiles_approx,
    "monthly_energy_mix": jobs.run_monthly_energy_mix,
    "renewable_share_yearly": jobs.run_renewable_share_yearly,
    "net_exchange_monthly": jobs.run_net_exchange_monthly,
    "hourly_load_profile": jobs.run_hourly_load_profile,
    "peak_demand_days": jobs.run_peak_demand_days,
    "national_daily_balance": jobs.run_national_daily_balance,
    "zone_monthly_consumption": jobs.run_zone_monthly_consumption,
    "coverage_imputation_audit": jobs.run_coverage_imputation_audit,
    "temperature_sensitivity": jobs.run_temperature_sensitivity,
    "daily_with_weather": jobs.run_daily_with_weather,
    "weather_gaps": jobs.run_weather_gaps,
    "not_null_failures": jobs.run_not_null_failures,
    "dimension_key_duplicates": jobs.run_dimension_key_duplicates,
    "orphan_fact_keys": jobs.run_orphan_fact_keys,
    "invalid_status_values": jobs.run_invalid_status_values,
    "duplicate_day_keys": jobs.run_duplicate_day_keys,
    "label_conflicts": jobs.run_label_conflicts,
    "duplicate_readings": jobs.run_duplicate_readings,
    "duplicate_weather_days": jobs.run_duplicate_weather_days,
    "quarantine_unparseable": jobs.run_quarantine_unparseable,
    "live_snapshot_quality": jobs.run_live_snapshot_quality,
    "latest_live_readings": jobs.run_latest_live_readings,
    "refresh_live_daily": jobs.run_refresh_live_daily,
    "refresh_current_fact": jobs.run_refresh_current_fact,
    "status_distribution": jobs.run_status_distribution,
    "promote_status": jobs.run_promote_status,
    "merge_live_with_revisions": jobs.run_merge_live_with_revisions,
    "live_vs_history_daily": jobs.run_live_vs_history_daily,
    "live_revision_drift": jobs.run_live_revision_drift,
    "backfill_daily_range": jobs.run_backfill_daily_range,
    "stream_live_ingest": jobs.run_stream_live_ingest,
    "stream_current_fact": jobs.run_stream_current_fact,
    "stream_daily_totals": jobs.run_stream_daily_totals,
    "warehouse_build": jobs.run_warehouse_build,
    "quality_report": jobs.run_quality_report,
    "peak_hour_by_season": jobs.run_peak_hour_by_season,
    "heating_degree_days_monthly": jobs.run_heating_degree_days_monthly,
    "repair_history": jobs.run_repair_history,
    "revision_timeline": jobs.run_revision_timeline,
    "forecast_consumption": jobs.run_forecast_consumption,
    "update_warehouse": jobs.run_update_warehouse,
    "publish_analyses": jobs.run_publish_analyses,
    "publish_fact_changes": jobs.run_publish_fact_changes,
    "daily_energy": jobs.run_daily_energy,
    "weather_corrected_consumption": jobs.run_weather_corrected_consumption,
    "watch_live_feed": jobs.run_watch_live_feed,
}
