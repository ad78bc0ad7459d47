-- Monthly imports, exports and net exchanges per region.
SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, region_code,
    CAST(sum(exchanges) AS DOUBLE) / 1000.0 AS net_gwh,
    CAST(coalesce(sum(exchanges) FILTER (WHERE exchanges > 0), 0) AS DOUBLE) / 1000.0 AS import_gwh,
    CAST(coalesce(sum(exchanges) FILTER (WHERE exchanges < 0), 0) AS DOUBLE) / 1000.0 AS export_gwh,
    count(*) FILTER (WHERE exchanges IS NULL) AS missing
FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2
