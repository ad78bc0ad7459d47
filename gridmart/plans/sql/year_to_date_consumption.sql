-- Running national consumption since 1 January.
WITH daily AS (
    SELECT CAST(ts AS DATE) AS day, sum(consumption) AS consumption
    FROM power_history WHERE consumption IS NOT NULL GROUP BY 1
)
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(consumption AS DOUBLE) / 1000.0 AS daily_gwh,
    CAST(sum(consumption) OVER (PARTITION BY year(day) ORDER BY day) AS DOUBLE) / 1000.0 AS running_gwh
FROM daily
