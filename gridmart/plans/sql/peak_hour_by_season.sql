-- Per region and season, the hour of day with the highest mean consumption.
WITH profile AS (
    SELECT region_code, CASE WHEN month(ts) IN (12, 1, 2) THEN 'Hiver' WHEN month(ts) IN (3, 4, 5) THEN 'Printemps' WHEN month(ts) IN (6, 7, 8) THEN 'Été' ELSE 'Automne' END AS season, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS readings,
        avg(consumption) AS avg_consumption
    FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region_code, season ORDER BY avg_consumption DESC, hour) AS pick
    FROM profile
)
SELECT region_code, season, hour AS peak_hour, avg_consumption, readings FROM ranked WHERE pick = 1
