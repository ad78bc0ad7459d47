-- Daily consumption regressed on cold-day mean temperature per region.
WITH d AS (
    SELECT CAST(ts AS DATE) AS day, region_code, sum(consumption) AS consumption
    FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2
),
t AS (
    SELECT "date" AS day, CAST(region_code AS VARCHAR) AS region_code, avg(tmean) AS t
    FROM daily_weather GROUP BY 1, 2 HAVING avg(tmean) IS NOT NULL
),
p AS (SELECT d.region_code, CAST(consumption AS DOUBLE) AS y, t AS x FROM d JOIN t USING (day, region_code) WHERE t < 15.0)
SELECT region_code, count(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
FROM p GROUP BY region_code HAVING count(*) >= 2 AND var_pop(x) > 0
