-- Best version of each region-day from the three sources; a first load numbers days and regions in order.
WITH h AS (
    SELECT CAST(ts AS DATE) AS date, region_code, nature, region, sum(consumption) AS consumption,
        sum(coalesce(thermal, 0)) AS thermal, sum(coalesce(nuclear, 0)) AS nuclear, sum(coalesce(solar, 0)) AS solar,
        sum(coalesce(hydro, 0)) AS hydro, sum(coalesce(pumping, 0)) AS pumping, sum(coalesce(bio, 0)) AS bio,
        sum(CASE WHEN wind IS NULL OR wind IN ('ND', '-') THEN 0 ELSE CAST(trim(wind) AS BIGINT) END) AS wind,
        sum(exchanges) AS exchanges
    FROM power_history WHERE consumption IS NOT NULL GROUP BY ALL
),
latest AS (
    SELECT * FROM power_live WHERE ts IS NOT NULL AND region_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_code, ts ORDER BY published_at DESC, snapshot_id DESC) = 1
),
l AS (
    SELECT CAST(ts AS DATE) AS date, region_code, max(published_at) AS updated_at, sum(coalesce(consumption, 0)) AS consumption,
        sum(coalesce(thermal, 0)) AS thermal, sum(coalesce(nuclear, 0)) AS nuclear, sum(coalesce(solar, 0)) AS solar,
        sum(coalesce(hydro, 0)) AS hydro, sum(coalesce(CAST(round(try_cast(trim(pumping) AS DECIMAL(18, 6))) AS BIGINT), 0)) AS pumping,
        sum(coalesce(bio, 0)) AS bio, sum(coalesce(wind, 0)) AS wind, sum(coalesce(exchanges, 0)) AS exchanges
    FROM latest GROUP BY ALL
),
versions AS (
    SELECT date, region_code, 'definitive' AS status, 'history' AS source, NULL::BIGINT AS revision_id, NULL::TIMESTAMPTZ AS updated_at,
        consumption, thermal, nuclear, solar, hydro, pumping, bio, wind, exchanges
    FROM h QUALIFY row_number() OVER (PARTITION BY date, region_code ORDER BY nature NULLS LAST, region NULLS LAST) = 1
    UNION ALL
    SELECT date, region_code, 'temps_reel', 'live', NULL, updated_at,
        consumption, thermal, nuclear, solar, hydro, pumping, bio, wind, exchanges
    FROM l
    UNION ALL
    SELECT day, region_code, status, 'revision', revision_id, updated_at, coalesce(consumption, 0), coalesce(thermal, 0),
        coalesce(nuclear, 0), coalesce(solar, 0), coalesce(hydro, 0), coalesce(pumping, 0), coalesce(bio, 0), coalesce(wind, 0),
        coalesce(exchanges, 0)
    FROM day_revisions WHERE region_code IS NOT NULL
),
best AS (
    SELECT *, thermal + nuclear + solar + hydro + bio + wind AS production, solar + hydro + bio + wind AS renewable
    FROM versions QUALIFY row_number() OVER (PARTITION BY date, region_code ORDER BY
        CASE status WHEN 'definitive' THEN 3 WHEN 'consolidee' THEN 2 WHEN 'temps_reel' THEN 1 ELSE 0 END DESC,
        source = 'history' DESC, updated_at DESC NULLS LAST, source = 'revision' DESC, revision_id DESC NULLS LAST) = 1
)
-- Two places in whole numbers: exact halves go away from zero.
SELECT date, region_code, dense_rank() OVER (ORDER BY date) AS time_id, dense_rank() OVER (ORDER BY region_code) AS geography_id,
    status, source, revision_id,
    sign(consumption) * ((abs(consumption) + 5) // 10) / 100.0 AS consumption_gwh,
    sign(thermal) * ((abs(thermal) + 5) // 10) / 100.0 AS thermal_gwh,
    sign(nuclear) * ((abs(nuclear) + 5) // 10) / 100.0 AS nuclear_gwh,
    sign(solar) * ((abs(solar) + 5) // 10) / 100.0 AS solar_gwh,
    sign(hydro) * ((abs(hydro) + 5) // 10) / 100.0 AS hydro_gwh,
    sign(pumping) * ((abs(pumping) + 5) // 10) / 100.0 AS pumping_gwh,
    sign(bio) * ((abs(bio) + 5) // 10) / 100.0 AS bio_gwh,
    sign(wind) * ((abs(wind) + 5) // 10) / 100.0 AS wind_gwh,
    sign(exchanges) * ((abs(exchanges) + 5) // 10) / 100.0 AS exchanges_gwh,
    sign(production) * ((abs(production) + 5) // 10) / 100.0 AS production_gwh,
    sign(renewable) * ((abs(renewable) + 5) // 10) / 100.0 AS renewable_gwh,
    CASE WHEN consumption <> 0 THEN sign(production) * sign(consumption)
        * ((20000 * abs(production) + abs(consumption)) // (2 * abs(consumption))) / 100.0 END AS coverage
FROM best
