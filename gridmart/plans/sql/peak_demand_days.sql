-- Per region and year, the three days with the highest single reading.
WITH days AS (
    SELECT region_code, CAST(ts AS DATE) AS day, max(consumption) AS day_peak, arg_min(ts, (-consumption, ts)) AS peak_ts
    FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT CAST(year(day) AS INTEGER) AS year, region_code,
        CAST(row_number() OVER (PARTITION BY year(day), region_code ORDER BY day_peak DESC, day) AS INTEGER) AS rank,
        day, CAST(day_peak AS BIGINT) AS day_peak, peak_ts
    FROM days
)
SELECT * FROM ranked WHERE rank <= 3
