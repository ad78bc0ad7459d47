-- Trailing 31-date consumption per region label inside the period, / 1000, rounded.
WITH daily AS (
    SELECT CAST(ts AS DATE) AS day, region, sum(consumption) AS consumption
    FROM power_history
    WHERE consumption IS NOT NULL
      AND ts >= TIMESTAMP '2024-02-15 00:00:00' AND ts < TIMESTAMP '2024-03-15 00:00:00'
    GROUP BY 1, 2
)
SELECT day, region,
    round(CAST(sum(consumption) OVER (PARTITION BY region ORDER BY day
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) / 1000.0) + 0.0 AS rolling_gwh
FROM daily
