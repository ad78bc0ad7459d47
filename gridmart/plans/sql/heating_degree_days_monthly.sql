-- Monthly heating degree days per region beside consumption.
WITH days AS (
    SELECT "date" AS day, CAST(region_code AS VARCHAR) AS region_code, avg(tmean) AS t
    FROM daily_weather GROUP BY 1, 2 HAVING avg(tmean) IS NOT NULL
),
hdd AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, region_code,
        sum(greatest(18.0 - t, 0.0)) AS heating_degree_days, count(*) AS weather_days
    FROM days GROUP BY 1, 2
),
cons AS (
    SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, power_history.region_code,
        CAST(sum(consumption) AS DOUBLE) / 1000.0 AS consumption_gwh,
        CAST(sum(consumption) FILTER (WHERE t IS NOT NULL) AS DOUBLE) / 1000.0 AS measured_gwh
    FROM power_history LEFT JOIN days
        ON days.region_code = power_history.region_code AND days.day = CAST(ts AS DATE)
    WHERE consumption IS NOT NULL GROUP BY 1, 2
)
SELECT month_start, region_code, heating_degree_days, weather_days, consumption_gwh,
    CASE WHEN heating_degree_days > 0 THEN measured_gwh / heating_degree_days END AS gwh_per_degree_day
FROM cons JOIN hdd USING (month_start, region_code)
