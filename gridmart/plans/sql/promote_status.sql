-- Best published version per region-day.
WITH r AS (SELECT DISTINCT * FROM day_revisions WHERE region_code IS NOT NULL),
p AS (
    SELECT *, CAST(CASE status WHEN 'definitive' THEN 3 WHEN 'consolidee' THEN 2 WHEN 'temps_reel' THEN 1 ELSE 0 END AS INTEGER) AS priority,
        row_number() OVER (PARTITION BY day, region_code ORDER BY CASE status WHEN 'definitive' THEN 3 WHEN 'consolidee' THEN 2 WHEN 'temps_reel' THEN 1 ELSE 0 END DESC, updated_at DESC, revision_id DESC) AS rn
    FROM r
)
SELECT day, region_code, revision_id, region, status, priority, consumption, thermal, nuclear, wind, solar, hydro,
    pumping, bio, exchanges, updated_at
FROM p WHERE rn = 1
