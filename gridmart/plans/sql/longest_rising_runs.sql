-- The three longest runs of strictly rising consumption.
WITH r AS (
    SELECT region, ts, consumption AS v, row_number() OVER () AS tie
    FROM power_history WHERE consumption IS NOT NULL
),
f AS (
    SELECT region, ts, v, tie, CASE WHEN v > lag(v) OVER (PARTITION BY region ORDER BY ts, v, tie) THEN 1 ELSE 0 END AS rising
    FROM r
),
g AS (
    SELECT *, sum(1 - rising) OVER (PARTITION BY region ORDER BY ts, v, tie ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM f
),
runs AS (
    SELECT region, min(ts) AS start, max(ts) AS finish, max(ts) - min(ts) AS duration, count(*) AS length,
        min(v) AS first_value, max(v) AS last_value, '[' || string_agg(CAST(v AS VARCHAR), ', ' ORDER BY ts, v, tie) || ']' AS run_values
    FROM g WHERE rising = 1 GROUP BY region, grp HAVING count(*) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY length DESC, duration DESC, start, region NULLS LAST) AS INTEGER) AS rank,
    start, duration, region, length, run_values
FROM runs ORDER BY rank LIMIT 3
