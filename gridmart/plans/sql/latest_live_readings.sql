-- Latest version of each live reading.
WITH staged AS (
    SELECT ts, region_code, region, snapshot_id, published_at,
        coalesce(consumption, 0) AS consumption, coalesce(thermal, 0) AS thermal, coalesce(nuclear, 0) AS nuclear,
        coalesce(wind, 0) AS wind, coalesce(solar, 0) AS solar, coalesce(hydro, 0) AS hydro,
        coalesce(CASE WHEN regexp_full_match(pumping, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
            THEN CAST(round(CAST(trim(pumping) AS DECIMAL(38, 9))) AS BIGINT) ELSE 0 END, 0) AS pumping,
        coalesce(bio, 0) AS bio, coalesce(exchanges, 0) AS exchanges,
        coverage_thermal, coverage_nuclear, coverage_wind, coverage_solar, coverage_hydro, coverage_bio
    FROM power_live
    WHERE ts IS NOT NULL AND region_code IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region_code, ts ORDER BY published_at DESC, snapshot_id DESC) AS rn,
        count(*) OVER (PARTITION BY region_code, ts) AS versions,
        min(published_at) OVER (PARTITION BY region_code, ts) AS first_published_at
    FROM staged
),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT region_code, ts, region, snapshot_id, published_at, first_published_at, versions, consumption, thermal, nuclear, wind, solar, hydro, pumping, bio, exchanges
FROM latest
