-- Completeness of the history per region and day.
SELECT CAST(ts AS DATE) AS day, region_code, count(*) AS rows, count(DISTINCT ts) AS distinct_times,
    count(*) FILTER (WHERE consumption IS NULL) AS null_consumption,
    count(*) FILTER (WHERE consumption = 0) AS zero_consumption,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM power_history GROUP BY 1, 2
