-- Area under the line between successive readings, cut at midnight.
WITH s AS (
    SELECT region_code, ts, consumption, coalesce(thermal, 0) AS thermal, nuclear, solar, hydro, pumping, bio,
        CASE WHEN wind IN ('ND', '-') THEN NULL ELSE CAST(trim(wind) AS BIGINT) END AS wind, exchanges, thermal AS raw_thermal,
        CASE lower(trim(nature)) WHEN 'données définitives' THEN 2 WHEN 'données consolidées' THEN 1 ELSE 0 END AS standing
    FROM power_history WHERE consumption IS NOT NULL
),
r AS (
    SELECT region_code, ts, CAST(consumption AS DOUBLE) AS c,
        CAST(thermal + coalesce(nuclear, 0) + coalesce(solar, 0) + coalesce(hydro, 0) + coalesce(bio, 0) + coalesce(wind, 0) AS DOUBLE) AS p
    FROM s QUALIFY row_number() OVER (PARTITION BY region_code, ts ORDER BY standing DESC, consumption DESC,
        raw_thermal DESC NULLS LAST, nuclear DESC NULLS LAST, solar DESC NULLS LAST, hydro DESC NULLS LAST,
        pumping DESC NULLS LAST, bio DESC NULLS LAST, wind DESC NULLS LAST, exchanges DESC NULLS LAST) = 1
),
pairs AS (
    SELECT region_code, epoch_us(ts) / 3.6e9 AS t0, c AS c0, p AS p0, lead(epoch_us(ts)) OVER w / 3.6e9 AS t1,
        lead(c) OVER w AS c1, lead(p) OVER w AS p1
    FROM r WINDOW w AS (PARTITION BY region_code ORDER BY ts)
),
parts AS (
    SELECT *, greatest(t0, 24 * d) AS a, least(t1, 24 * (d + 1)) AS b
    FROM (SELECT *, unnest([floor(t0 / 24), floor(t0 / 24) + 1]) AS d FROM pairs WHERE t1 - t0 <= 6)
)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, region_code, sum(b - a) AS hours,
    sum((b - a) * (c0 + (c1 - c0) / (t1 - t0) * ((a + b) / 2 - t0))) AS consumption_mwh,
    sum((b - a) * (p0 + (p1 - p0) / (t1 - t0) * ((a + b) / 2 - t0))) AS production_mwh
FROM parts WHERE b > a GROUP BY d, region_code
