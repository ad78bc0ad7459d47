-- Daily consumption at normal temperatures, by each region's slope below 15 degrees.
WITH d AS (
    SELECT CAST(ts AS DATE) AS day, region_code, sum(consumption) AS consumption
    FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2
),
t AS (
    SELECT "date" AS day, CAST(region_code AS VARCHAR) AS region_code, avg(tmean) AS tmean
    FROM daily_weather GROUP BY 1, 2 HAVING avg(tmean) IS NOT NULL
),
n AS (SELECT region_code, month(day) AS m, day(day) AS dom, avg(tmean) AS normal_tmean FROM t GROUP BY ALL),
s AS (
    SELECT region_code, regr_slope(CAST(consumption AS DOUBLE), tmean) AS slope FROM d JOIN t USING (day, region_code)
    WHERE tmean < 15.0 GROUP BY region_code HAVING count(*) >= 2 AND var_pop(tmean) > 0
)
SELECT d.day, d.region_code, CAST(consumption AS BIGINT) AS consumption, tmean, normal_tmean,
    consumption - slope * (CASE WHEN tmean < 15 THEN tmean WHEN tmean >= 15 THEN 15 END
        - CASE WHEN normal_tmean < 15 THEN normal_tmean WHEN normal_tmean >= 15 THEN 15 END) AS corrected
FROM d LEFT JOIN t USING (day, region_code)
    LEFT JOIN n ON n.region_code = d.region_code AND m = month(d.day) AND dom = day(d.day)
    LEFT JOIN s ON s.region_code = d.region_code
