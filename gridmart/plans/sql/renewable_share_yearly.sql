-- Renewable production as a share of consumption per region and year.
WITH staged AS (
    SELECT region_code, region, nature, ts, consumption, thermal, nuclear, solar, hydro, pumping, bio, exchanges,
        CASE WHEN wind IS NULL OR wind IN ('ND', '-') THEN NULL ELSE CAST(trim(wind) AS BIGINT) END AS wind,
        coverage_thermal, coverage_nuclear, coverage_wind, coverage_solar, coverage_hydro, coverage_bio, load_factor_thermal, load_factor_nuclear, load_factor_wind, load_factor_solar, load_factor_hydro, load_factor_bio
    FROM power_history
    WHERE consumption IS NOT NULL
),
filled AS (
    SELECT region_code, region, nature, ts, consumption,
        coalesce(thermal, 0) AS thermal, coalesce(nuclear, 0) AS nuclear, coalesce(solar, 0) AS solar,
        coalesce(hydro, 0) AS hydro, coalesce(pumping, 0) AS pumping, coalesce(bio, 0) AS bio,
        coalesce(wind, 0) AS wind, exchanges,
        coverage_thermal, coverage_nuclear, coverage_wind, coverage_solar, coverage_hydro, coverage_bio, load_factor_thermal, load_factor_nuclear, load_factor_wind, load_factor_solar, load_factor_hydro, load_factor_bio
    FROM staged
)
SELECT CAST(year(ts) AS INTEGER) AS year, region_code, CAST(sum(consumption) AS DOUBLE) / 1000.0 AS consumption_gwh,
    CAST(sum(solar + hydro + bio + wind) AS DOUBLE) / 1000.0 AS renewable_gwh,
    CASE WHEN sum(consumption) <> 0 THEN 100.0 * CAST(sum(solar + hydro + bio + wind) AS DOUBLE) / CAST(sum(consumption) AS DOUBLE) END AS renewable_share
FROM filled GROUP BY 1, 2
