-- Best version per region-day between live totals and revisions.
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
latest AS (SELECT * FROM ranked WHERE rn = 1),
live_daily AS (
    SELECT CAST(ts AS DATE) AS day, region_code, max(region) AS region, 'temps_reel' AS status,
        CAST(sum(consumption) AS BIGINT) AS consumption, CAST(sum(thermal) AS BIGINT) AS thermal, CAST(sum(nuclear) AS BIGINT) AS nuclear, CAST(sum(solar) AS BIGINT) AS solar, CAST(sum(hydro) AS BIGINT) AS hydro, CAST(sum(bio) AS BIGINT) AS bio, CAST(sum(wind) AS BIGINT) AS wind, CAST(sum(pumping) AS BIGINT) AS pumping, CAST(sum(exchanges) AS BIGINT) AS exchanges,
        avg(coverage_thermal) AS coverage_thermal, avg(coverage_nuclear) AS coverage_nuclear, avg(coverage_wind) AS coverage_wind, avg(coverage_solar) AS coverage_solar, avg(coverage_hydro) AS coverage_hydro, avg(coverage_bio) AS coverage_bio,
        max(published_at) AS updated_at
    FROM latest GROUP BY 1, 2
),
candidates AS (
    SELECT day, region_code, status, 1 AS priority, 'live' AS source, CAST(NULL AS BIGINT) AS revision_id,
        consumption, exchanges, updated_at
    FROM live_daily
    UNION ALL
    SELECT day, region_code, status, CAST(CASE status WHEN 'definitive' THEN 3 WHEN 'consolidee' THEN 2 WHEN 'temps_reel' THEN 1 ELSE 0 END AS INTEGER), 'revision', revision_id, consumption, exchanges, updated_at
    FROM (SELECT DISTINCT * FROM day_revisions WHERE region_code IS NOT NULL)
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY day, region_code ORDER BY priority DESC, updated_at DESC,
        CASE WHEN source = 'revision' THEN 0 ELSE 1 END, revision_id DESC NULLS LAST) AS pick
    FROM candidates
)
SELECT day, region_code, status, priority, source, revision_id, consumption, exchanges, updated_at
FROM best WHERE pick = 1
