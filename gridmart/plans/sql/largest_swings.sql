-- The twenty largest day-over-day changes of daily consumption.
WITH daily AS (
    SELECT CAST(ts AS DATE) AS day, region_code, region, nature, CAST(sum(consumption) AS BIGINT) AS consumption
    FROM power_history
    WHERE consumption IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
changes AS (
    SELECT day, region, nature,
        consumption - lag(consumption) OVER (PARTITION BY region ORDER BY day, nature NULLS LAST, region_code) AS change
    FROM daily
)
SELECT CAST(row_number() OVER (ORDER BY abs(change) DESC NULLS LAST, day, region NULLS LAST, nature NULLS LAST) AS INTEGER) AS rank,
    day, region, nature, CAST(change AS BIGINT) AS change
FROM changes
ORDER BY rank
LIMIT 20
