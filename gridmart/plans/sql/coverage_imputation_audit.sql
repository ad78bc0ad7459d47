-- Published versus imputed coverage ratios per region, year and source.
SELECT CAST(year(ts) AS INTEGER) AS year, region_code, 'thermal' AS source, count(*) AS readings,
    count(coverage_thermal) AS published,
    count(*) FILTER (WHERE coverage_thermal IS NULL AND consumption = 0) AS imputed_zero,
    count(*) FILTER (WHERE coverage_thermal IS NULL AND consumption <> 0) AS imputed_ratio
FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2 UNION ALL 
SELECT CAST(year(ts) AS INTEGER) AS year, region_code, 'nuclear' AS source, count(*) AS readings,
    count(coverage_nuclear) AS published,
    count(*) FILTER (WHERE coverage_nuclear IS NULL AND consumption = 0) AS imputed_zero,
    count(*) FILTER (WHERE coverage_nuclear IS NULL AND consumption <> 0) AS imputed_ratio
FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2 UNION ALL 
SELECT CAST(year(ts) AS INTEGER) AS year, region_code, 'wind' AS source, count(*) AS readings,
    count(coverage_wind) AS published,
    count(*) FILTER (WHERE coverage_wind IS NULL AND consumption = 0) AS imputed_zero,
    count(*) FILTER (WHERE coverage_wind IS NULL AND consumption <> 0) AS imputed_ratio
FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2 UNION ALL 
SELECT CAST(year(ts) AS INTEGER) AS year, region_code, 'solar' AS source, count(*) AS readings,
    count(coverage_solar) AS published,
    count(*) FILTER (WHERE coverage_solar IS NULL AND consumption = 0) AS imputed_zero,
    count(*) FILTER (WHERE coverage_solar IS NULL AND consumption <> 0) AS imputed_ratio
FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2 UNION ALL 
SELECT CAST(year(ts) AS INTEGER) AS year, region_code, 'hydro' AS source, count(*) AS readings,
    count(coverage_hydro) AS published,
    count(*) FILTER (WHERE coverage_hydro IS NULL AND consumption = 0) AS imputed_zero,
    count(*) FILTER (WHERE coverage_hydro IS NULL AND consumption <> 0) AS imputed_ratio
FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2 UNION ALL 
SELECT CAST(year(ts) AS INTEGER) AS year, region_code, 'bio' AS source, count(*) AS readings,
    count(coverage_bio) AS published,
    count(*) FILTER (WHERE coverage_bio IS NULL AND consumption = 0) AS imputed_zero,
    count(*) FILTER (WHERE coverage_bio IS NULL AND consumption <> 0) AS imputed_ratio
FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2
