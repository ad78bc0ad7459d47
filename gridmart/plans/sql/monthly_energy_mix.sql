-- Share of each source in each region's monthly production.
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
m AS (
    SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, region_code, sum(thermal) AS s_thermal, sum(nuclear) AS s_nuclear, sum(wind) AS s_wind, sum(solar) AS s_solar, sum(hydro) AS s_hydro, sum(bio) AS s_bio
    FROM filled GROUP BY 1, 2
),
u AS (
    UNPIVOT (SELECT month_start, region_code, s_thermal + s_nuclear + s_wind + s_solar + s_hydro + s_bio AS total,
        s_thermal AS thermal, s_nuclear AS nuclear, s_wind AS wind, s_solar AS solar, s_hydro AS hydro, s_bio AS bio FROM m)
    ON thermal, nuclear, wind, solar, hydro, bio INTO NAME source VALUE s
)
SELECT month_start, region_code, source, CAST(s AS DOUBLE) / 1000.0 AS output_gwh,
    CASE WHEN total <> 0 THEN 100.0 * CAST(s AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM u
