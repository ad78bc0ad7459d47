-- Region-days with more than one temperature row.
SELECT "date", region_code, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
    count(DISTINCT (region, tmin, tmax, tmean)::VARCHAR) > 1 AS conflicting,
    max(tmean) - min(tmean) AS tmean_spread
FROM daily_weather GROUP BY 1, 2 HAVING count(*) > 1
