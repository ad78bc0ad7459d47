-- All-time peak output per region code and source, with its earliest time.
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
),
u AS (
    UNPIVOT (SELECT region_code, ts, thermal, nuclear, wind, solar, hydro, bio FROM filled)
    ON thermal, nuclear, wind, solar, hydro, bio INTO NAME source VALUE output
)
SELECT region_code, source, CAST(max(output) AS BIGINT) AS peak, arg_min(ts, (-output, ts)) AS peak_ts
FROM u GROUP BY region_code, source
