-- National daily balance of consumption, sources, pumping and exchanges.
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
SELECT CAST(ts AS DATE) AS day, CAST(sum(consumption) AS BIGINT) AS consumption, CAST(sum(thermal) AS BIGINT) AS thermal, CAST(sum(nuclear) AS BIGINT) AS nuclear, CAST(sum(wind) AS BIGINT) AS wind, CAST(sum(solar) AS BIGINT) AS solar, CAST(sum(hydro) AS BIGINT) AS hydro, CAST(sum(bio) AS BIGINT) AS bio, CAST(sum(pumping) AS BIGINT) AS pumping, CAST(sum(exchanges) AS BIGINT) AS exchanges,
    CAST(sum(thermal) + sum(nuclear) + sum(wind) + sum(solar) + sum(hydro) + sum(bio) AS BIGINT) AS production,
    count(DISTINCT region_code) AS regions
FROM filled GROUP BY 1
