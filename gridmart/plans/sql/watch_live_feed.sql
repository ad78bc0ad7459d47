-- Live readings against the mean of their region, month and hour in history.
WITH n AS (
    SELECT region_code, month(ts) AS m, hour(ts) AS h, avg(consumption) AS expected, stddev_samp(consumption) AS spread
    FROM power_history WHERE consumption > 0 GROUP BY ALL
)
SELECT snapshot_id, published_at, l.region_code, ts, consumption, expected, abs(consumption - expected) > 3 * spread AS unusual
FROM power_live l LEFT JOIN n ON n.region_code = l.region_code AND m = month(ts) AND h = hour(ts)
WHERE ts IS NOT NULL AND l.region_code IS NOT NULL AND consumption IS NOT NULL
