-- Region-days with readings but no temperature row.
SELECT CAST(ts AS DATE) AS day, region_code, count(*) AS readings
FROM power_history h
WHERE consumption IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM daily_weather w WHERE w."date" = CAST(h.ts AS DATE) AND CAST(w.region_code AS VARCHAR) = h.region_code)
GROUP BY 1, 2
