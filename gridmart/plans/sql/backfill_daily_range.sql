-- Daily rows of the backfilled months, load factors against all-history peaks.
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
peaks AS (
    SELECT region_code, max(thermal) AS peak_thermal, max(nuclear) AS peak_nuclear, max(wind) AS peak_wind, max(solar) AS peak_solar, max(hydro) AS peak_hydro, max(bio) AS peak_bio
    FROM filled GROUP BY region_code
),
cleaned AS (
    SELECT f.region_code, region, nature, ts, consumption, thermal, nuclear, solar, hydro, pumping, bio, wind, exchanges,
    coalesce(coverage_thermal, CASE WHEN consumption = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * thermal / consumption) + 0.0 END) AS coverage_thermal,
    coalesce(coverage_nuclear, CASE WHEN consumption = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * nuclear / consumption) + 0.0 END) AS coverage_nuclear,
    coalesce(coverage_wind, CASE WHEN consumption = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * wind / consumption) + 0.0 END) AS coverage_wind,
    coalesce(coverage_solar, CASE WHEN consumption = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * solar / consumption) + 0.0 END) AS coverage_solar,
    coalesce(coverage_hydro, CASE WHEN consumption = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * hydro / consumption) + 0.0 END) AS coverage_hydro,
    coalesce(coverage_bio, CASE WHEN consumption = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * bio / consumption) + 0.0 END) AS coverage_bio,
    CASE WHEN peak_thermal = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * thermal / peak_thermal) + 0.0 END AS load_factor_thermal,
    CASE WHEN peak_nuclear = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * nuclear / peak_nuclear) + 0.0 END AS load_factor_nuclear,
    CASE WHEN peak_wind = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * wind / peak_wind) + 0.0 END AS load_factor_wind,
    CASE WHEN peak_solar = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * solar / peak_solar) + 0.0 END AS load_factor_solar,
    CASE WHEN peak_hydro = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * hydro / peak_hydro) + 0.0 END AS load_factor_hydro,
    CASE WHEN peak_bio = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * bio / peak_bio) + 0.0 END AS load_factor_bio
    FROM filled f JOIN peaks p ON f.region_code IS NOT DISTINCT FROM p.region_code
)
SELECT CAST(ts AS DATE) AS day, region_code, region, nature,
    CAST(sum(consumption) AS BIGINT) AS consumption, CAST(sum(thermal) AS BIGINT) AS thermal, CAST(sum(nuclear) AS BIGINT) AS nuclear, CAST(sum(solar) AS BIGINT) AS solar, CAST(sum(hydro) AS BIGINT) AS hydro, CAST(sum(pumping) AS BIGINT) AS pumping, CAST(sum(bio) AS BIGINT) AS bio, CAST(sum(wind) AS BIGINT) AS wind, CAST(sum(exchanges) AS BIGINT) AS exchanges,
    avg(coverage_thermal) AS coverage_thermal, avg(coverage_nuclear) AS coverage_nuclear, avg(coverage_wind) AS coverage_wind, avg(coverage_solar) AS coverage_solar, avg(coverage_hydro) AS coverage_hydro, avg(coverage_bio) AS coverage_bio, avg(load_factor_thermal) AS load_factor_thermal, avg(load_factor_nuclear) AS load_factor_nuclear, avg(load_factor_wind) AS load_factor_wind, avg(load_factor_solar) AS load_factor_solar, avg(load_factor_hydro) AS load_factor_hydro, avg(load_factor_bio) AS load_factor_bio
FROM cleaned
WHERE ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1, 2, 3, 4
