-- Per live snapshot, rows the staging will drop or alter.
SELECT snapshot_id, max(published_at) AS published_at, count(*) AS rows,
    count(*) FILTER (WHERE ts IS NULL OR region_code IS NULL) AS keyless,
    count(*) FILTER (WHERE consumption IS NULL) AS null_consumption,
    count(*) FILTER (WHERE pumping IS NOT NULL AND NOT regexp_full_match(pumping, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')) AS bad_pumping,
    count(*) FILTER (WHERE epoch_us(published_at) - epoch_us(ts) > 24 * 3600 * 1000000::BIGINT) AS late
FROM power_live GROUP BY 1
