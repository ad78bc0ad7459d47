-- One row per region and time, chosen by ranking the delivered rows.
WITH s AS (
    SELECT region_code, ts, region, consumption, thermal, nuclear, solar, hydro, pumping, bio,
        CASE WHEN wind IN ('ND', '-') THEN NULL ELSE CAST(trim(wind) AS BIGINT) END AS wind, exchanges,
        CASE lower(trim(nature)) WHEN 'données définitives' THEN 'definitive' WHEN 'données consolidées' THEN 'consolidee' END AS status
    FROM power_history WHERE consumption IS NOT NULL
),
labels AS (
    SELECT region_code, region FROM (SELECT region_code, region, count(*) AS n FROM s WHERE region IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY n DESC, region) = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region_code, ts ORDER BY
            CASE status WHEN 'definitive' THEN 2 WHEN 'consolidee' THEN 1 ELSE 0 END DESC,
            consumption DESC NULLS LAST, thermal DESC NULLS LAST, nuclear DESC NULLS LAST, solar DESC NULLS LAST,
            hydro DESC NULLS LAST, pumping DESC NULLS LAST, bio DESC NULLS LAST, wind DESC NULLS LAST,
            exchanges DESC NULLS LAST) AS place
    FROM s
),
copies AS (
    SELECT region_code, ts, count(*) AS copies,
        count(DISTINCT concat_ws('|', consumption, coalesce(CAST(thermal AS VARCHAR), '-'), coalesce(CAST(nuclear AS VARCHAR), '-'),
            coalesce(CAST(solar AS VARCHAR), '-'), coalesce(CAST(hydro AS VARCHAR), '-'), coalesce(CAST(pumping AS VARCHAR), '-'),
            coalesce(CAST(bio AS VARCHAR), '-'), coalesce(CAST(wind AS VARCHAR), '-'), coalesce(CAST(exchanges AS VARCHAR), '-'))) > 1 AS conflicting
    FROM s GROUP BY region_code, ts
)
SELECT region_code, ts, labels.region, status, consumption, thermal, nuclear, solar, hydro, pumping, bio, wind, exchanges,
    copies, conflicting
FROM ranked JOIN copies USING (region_code, ts) LEFT JOIN labels USING (region_code) WHERE place = 1
