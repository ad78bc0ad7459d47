-- Day versions with a status outside the accepted list.
SELECT revision_id, day, region_code, status FROM day_revisions
WHERE status IS NOT NULL AND status NOT IN ('temps_reel', 'consolidee', 'definitive')
