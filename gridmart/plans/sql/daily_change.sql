-- Day-over-day change of each label's daily consumption.
WITH daily AS (
    SELECT CAST(ts AS DATE) AS day, region_code, region, nature, CAST(sum(consumption) AS BIGINT) AS consumption
    FROM power_history
    WHERE consumption IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT day, region, nature, region_code, consumption,
    CAST(consumption - lag(consumption) OVER (PARTITION BY region ORDER BY day, nature NULLS LAST, region_code) AS BIGINT) AS change
FROM daily
