-- Region codes seen with more than one label spelling, per source table.
SELECT 'power_history' AS source_table, code AS region_code, region, count(*) AS rows
FROM (SELECT CAST(region_code AS VARCHAR) AS code, region FROM power_history WHERE region_code IS NOT NULL) x
WHERE code IN (SELECT CAST(region_code AS VARCHAR) FROM power_history WHERE region_code IS NOT NULL
               GROUP BY 1 HAVING count(DISTINCT coalesce(region, chr(0) || 'null')) > 1)
GROUP BY 1, 2, 3 UNION ALL 
SELECT 'power_live' AS source_table, code AS region_code, region, count(*) AS rows
FROM (SELECT CAST(region_code AS VARCHAR) AS code, region FROM power_live WHERE region_code IS NOT NULL) x
WHERE code IN (SELECT CAST(region_code AS VARCHAR) FROM power_live WHERE region_code IS NOT NULL
               GROUP BY 1 HAVING count(DISTINCT coalesce(region, chr(0) || 'null')) > 1)
GROUP BY 1, 2, 3 UNION ALL 
SELECT 'daily_weather' AS source_table, code AS region_code, region, count(*) AS rows
FROM (SELECT CAST(region_code AS VARCHAR) AS code, region FROM daily_weather WHERE region_code IS NOT NULL) x
WHERE code IN (SELECT CAST(region_code AS VARCHAR) FROM daily_weather WHERE region_code IS NOT NULL
               GROUP BY 1 HAVING count(DISTINCT coalesce(region, chr(0) || 'null')) > 1)
GROUP BY 1, 2, 3
