-- Consumption by hour of day per region and season.
SELECT region_code, CASE WHEN month(ts) IN (12, 1, 2) THEN 'Hiver' WHEN month(ts) IN (3, 4, 5) THEN 'Printemps' WHEN month(ts) IN (6, 7, 8) THEN 'Été' ELSE 'Automne' END AS season, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS readings,
    avg(consumption) AS avg_consumption, CAST(max(consumption) AS BIGINT) AS max_consumption
FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2, 3
