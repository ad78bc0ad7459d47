-- Per year, the first day running national consumption reaches the renewable output.
WITH readings AS (
    SELECT ts, consumption,
        coalesce(solar, 0) + coalesce(hydro, 0) + coalesce(pumping, 0) + coalesce(bio, 0) + coalesce(CASE WHEN wind IS NULL OR wind IN ('ND', '-') THEN NULL ELSE CAST(trim(wind) AS BIGINT) END, 0) AS renewable
    FROM power_history WHERE consumption IS NOT NULL
),
targets AS (
    SELECT CAST(year(ts) AS INTEGER) AS year, CAST(sum(renewable) AS DOUBLE) / 1000.0 AS target_gwh FROM readings GROUP BY 1
),
daily AS (SELECT CAST(ts AS DATE) AS day, sum(consumption) AS consumption FROM readings GROUP BY 1),
running AS (
    SELECT CAST(year(day) AS INTEGER) AS year, day,
        CAST(sum(consumption) OVER (PARTITION BY year(day) ORDER BY day) AS DOUBLE) / 1000.0 AS running_gwh
    FROM daily
)
SELECT r.year, min(r.day) AS overshoot_day, t.target_gwh, min(r.running_gwh) AS running_gwh
FROM running r JOIN targets t ON r.year = t.year AND r.running_gwh >= t.target_gwh
GROUP BY r.year, t.target_gwh
