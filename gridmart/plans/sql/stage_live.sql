-- Staged live rows: keyed rows, zero-filled measures, parsed pumping, status and load time.
SELECT ts, region_code, region, nature, 'temps_reel' AS status, published_at AS loaded_at, snapshot_id,
    coalesce(consumption, 0) AS consumption, coalesce(thermal, 0) AS thermal, coalesce(nuclear, 0) AS nuclear,
    coalesce(wind, 0) AS wind, coalesce(solar, 0) AS solar, coalesce(hydro, 0) AS hydro,
    coalesce(CASE WHEN regexp_full_match(pumping, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
        THEN CAST(round(CAST(trim(pumping) AS DECIMAL(38, 9))) AS BIGINT) ELSE 0 END, 0) AS pumping,
    coalesce(bio, 0) AS bio, coalesce(exchanges, 0) AS exchanges,
    coverage_thermal, coverage_nuclear, coverage_wind, coverage_solar, coverage_hydro, coverage_bio, load_factor_thermal, load_factor_nuclear, load_factor_wind, load_factor_solar, load_factor_hydro, load_factor_bio
FROM power_live
WHERE ts IS NOT NULL AND region_code IS NOT NULL
