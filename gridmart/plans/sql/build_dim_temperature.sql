-- Temperature dimension by whole degree.
WITH buckets AS (
    SELECT round(tmean) + 0.0 AS degree, min(tmin) AS tmin_low, max(tmax) AS tmax_high,
        CAST(sum(CAST(tmean AS DECIMAL(30, 2))) AS DOUBLE) / count(tmean) AS tmean_avg
    FROM daily_weather GROUP BY 1
),
dim_temperature AS (
    SELECT CAST(row_number() OVER (ORDER BY degree NULLS LAST) AS BIGINT) AS temperature_id, degree, tmin_low, tmax_high,
        tmean_avg, CASE WHEN tmean_avg < 0 THEN 'Glacial' WHEN tmean_avg < 8 THEN 'Froid' WHEN tmean_avg < 17 THEN 'Modéré'
        WHEN tmean_avg <= 25 THEN 'Idéal' WHEN tmean_avg < 33 THEN 'Chaud' WHEN tmean_avg >= 33 THEN 'Extrême' END AS band
    FROM buckets
)
SELECT * FROM dim_temperature
