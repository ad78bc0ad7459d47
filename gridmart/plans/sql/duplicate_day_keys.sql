-- Region-days held more than once by the daily table.
WITH daily AS (
    SELECT CAST(ts AS DATE) AS day, region_code, region, nature, CAST(sum(consumption) AS BIGINT) AS consumption
    FROM power_history
    WHERE consumption IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT day, region_code, count(*) AS rows, count(DISTINCT nature) AS natures,
    count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END) AS labels
FROM daily GROUP BY 1, 2 HAVING count(*) > 1
