-- National renewable output per year, pumping included.
WITH readings AS (
    SELECT ts, consumption,
        coalesce(solar, 0) + coalesce(hydro, 0) + coalesce(pumping, 0) + coalesce(bio, 0) + coalesce(CASE WHEN wind IS NULL OR wind IN ('ND', '-') THEN NULL ELSE CAST(trim(wind) AS BIGINT) END, 0) AS renewable
    FROM power_history WHERE consumption IS NOT NULL
)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(sum(renewable) AS DOUBLE) / 1000.0 AS renewable_gwh, count(*) AS readings
FROM readings GROUP BY 1
