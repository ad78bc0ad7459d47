-- Raw measure texts that cannot be parsed.
SELECT 'power_history' AS source_table, 'wind' AS column_name, region_code, ts, wind AS raw_value
FROM power_history
WHERE wind IS NOT NULL AND wind NOT IN ('ND', '-') AND NOT regexp_full_match(wind, '\s*[+-]?[0-9]+\s*')
UNION ALL
SELECT 'power_live', 'pumping', region_code, ts, pumping
FROM power_live
WHERE pumping IS NOT NULL AND NOT regexp_full_match(pumping, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
