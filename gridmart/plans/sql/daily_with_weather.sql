-- Daily totals beside the day's temperatures.
WITH daily AS (
    SELECT CAST(ts AS DATE) AS day, region_code, region, nature, CAST(sum(consumption) AS BIGINT) AS consumption
    FROM power_history
    WHERE consumption IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
weather AS (SELECT "date" AS day, CAST(region_code AS VARCHAR) AS region_code, tmin, tmax, tmean FROM daily_weather)
SELECT d.day, d.region_code, d.region, d.nature, d.consumption, w.tmin, w.tmax, w.tmean
FROM daily d LEFT JOIN weather w ON d.day = w.day AND d.region_code = w.region_code
