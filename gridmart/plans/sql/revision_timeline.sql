-- Versions of a region-day that no earlier published one outranks, each with the time it was current.
WITH r AS (
    SELECT DISTINCT *, CAST(CASE status WHEN 'definitive' THEN 3 WHEN 'consolidee' THEN 2 WHEN 'temps_reel' THEN 1 ELSE 0 END AS INTEGER) AS priority
    FROM day_revisions WHERE region_code IS NOT NULL
),
current AS (
    SELECT * FROM r WHERE NOT EXISTS (
        SELECT 1 FROM r b
        WHERE b.day = r.day AND b.region_code = r.region_code AND b.updated_at <= r.updated_at
            AND (b.priority > r.priority
                OR (b.priority = r.priority AND b.updated_at = r.updated_at AND b.revision_id > r.revision_id)))
)
SELECT day, region_code, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY day, region_code ORDER BY updated_at) AS valid_to,
    revision_id, status, priority, consumption
FROM current
