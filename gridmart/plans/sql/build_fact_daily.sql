-- Star fact: daily GWh per region with dimension ids and temperatures.
WITH staged AS (
    SELECT region_code, region, nature, ts, consumption, thermal, nuclear, solar, hydro, pumping, bio, exchanges,
        CASE WHEN wind IS NULL OR wind IN ('ND', '-') THEN NULL ELSE CAST(trim(wind) AS BIGINT) END AS wind,
        coverage_thermal, coverage_nuclear, coverage_wind, coverage_solar, coverage_hydro, coverage_bio, load_factor_thermal, load_factor_nuclear, load_factor_wind, load_factor_solar, load_factor_hydro, load_factor_bio
    FROM power_history
    WHERE consumption IS NOT NULL
),
filled AS (
    SELECT region_code, region, nature, ts, consumption,
        coalesce(thermal, 0) AS thermal, coalesce(nuclear, 0) AS nuclear, coalesce(solar, 0) AS solar,
        coalesce(hydro, 0) AS hydro, coalesce(pumping, 0) AS pumping, coalesce(bio, 0) AS bio,
        coalesce(wind, 0) AS wind, exchanges,
        coverage_thermal, coverage_nuclear, coverage_wind, coverage_solar, coverage_hydro, coverage_bio, load_factor_thermal, load_factor_nuclear, load_factor_wind, load_factor_solar, load_factor_hydro, load_factor_bio
    FROM staged
),
covered AS (
    SELECT region_code, region, nature, ts, consumption, thermal, nuclear, solar, hydro, pumping, bio, wind, exchanges,
    coalesce(coverage_thermal, CASE WHEN consumption = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * thermal / consumption) + 0.0 END) AS coverage_thermal,
    coalesce(coverage_nuclear, CASE WHEN consumption = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * nuclear / consumption) + 0.0 END) AS coverage_nuclear,
    coalesce(coverage_wind, CASE WHEN consumption = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * wind / consumption) + 0.0 END) AS coverage_wind,
    coalesce(coverage_solar, CASE WHEN consumption = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * solar / consumption) + 0.0 END) AS coverage_solar,
    coalesce(coverage_hydro, CASE WHEN consumption = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * hydro / consumption) + 0.0 END) AS coverage_hydro,
    coalesce(coverage_bio, CASE WHEN consumption = 0 THEN 0.0 ELSE round(CAST(100.0 AS DOUBLE) * bio / consumption) + 0.0 END) AS coverage_bio
    FROM filled
),
daily AS (
    SELECT CAST(ts AS DATE) AS day, region_code, region, nature,
        sum(consumption) AS consumption, sum(thermal) AS thermal, sum(nuclear) AS nuclear, sum(solar) AS solar, sum(hydro) AS hydro, sum(pumping) AS pumping, sum(bio) AS bio, sum(wind) AS wind, sum(exchanges) AS exchanges,
        avg(coverage_thermal) AS coverage_thermal, avg(coverage_nuclear) AS coverage_nuclear, avg(coverage_wind) AS coverage_wind, avg(coverage_solar) AS coverage_solar, avg(coverage_hydro) AS coverage_hydro, avg(coverage_bio) AS coverage_bio
    FROM covered GROUP BY 1, 2, 3, 4
),
weather AS (SELECT "date" AS day, CAST(region_code AS VARCHAR) AS region_code, tmin, tmax, tmean FROM daily_weather),
dim_time AS (
    SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS time_id, d AS date,
        CAST(day(d) AS INTEGER) AS day_of_month, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
        CAST(quarter(d) AS INTEGER) AS quarter, CASE WHEN month(d) IN (12, 1, 2) THEN 'Hiver' WHEN month(d) IN (3, 4, 5) THEN 'Printemps' WHEN month(d) IN (6, 7, 8) THEN 'Été' ELSE 'Automne' END AS season,
        list_extract(['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre', 'Octobre', 'Novembre', 'Décembre'], month(d)) AS month_name,
        CAST(dayofweek(d) AS INTEGER) AS weekday, dayname(d) AS weekday_name, dayofweek(d) IN (0, 6) AS is_weekend
    FROM (SELECT DISTINCT CAST(ts AS DATE) AS d FROM power_history WHERE consumption IS NOT NULL)
),
dim_geography AS (
    SELECT CAST(row_number() OVER (ORDER BY region_code, region NULLS LAST) AS BIGINT) AS geography_id,
        'France' AS country, CASE
        WHEN region IN ('Île-de-France') THEN 'IdF'
        WHEN region IN ('Hauts-de-France', 'Grand Est', 'Bourgogne-Franche-Comté') THEN 'NE'
        WHEN region IN ('Bretagne', 'Normandie', 'Pays de la Loire', 'Centre-Val de Loire') THEN 'NO'
        WHEN region IN ('Nouvelle-Aquitaine', 'Occitanie') THEN 'SO'
        WHEN region IN ('Auvergne-Rhône-Alpes', 'Provence-Alpes-Côte d''Azur') THEN 'SE'
        ELSE 'Autre' END AS zone, region_code, region
    FROM (SELECT DISTINCT region_code, region FROM power_history WHERE consumption IS NOT NULL)
),
buckets AS (
    SELECT round(tmean) + 0.0 AS degree, min(tmin) AS tmin_low, max(tmax) AS tmax_high,
        CAST(sum(CAST(tmean AS DECIMAL(30, 2))) AS DOUBLE) / count(tmean) AS tmean_avg
    FROM daily_weather GROUP BY 1
),
dim_temperature AS (
    SELECT CAST(row_number() OVER (ORDER BY degree NULLS LAST) AS BIGINT) AS temperature_id, degree, tmin_low, tmax_high,
        tmean_avg, CASE WHEN tmean_avg < 0 THEN 'Glacial' WHEN tmean_avg < 8 THEN 'Froid' WHEN tmean_avg < 17 THEN 'Modéré'
        WHEN tmean_avg <= 25 THEN 'Idéal' WHEN tmean_avg < 33 THEN 'Chaud' WHEN tmean_avg >= 33 THEN 'Extrême' END AS band
    FROM buckets
),
gwh AS (
    SELECT t.time_id, g.geography_id, dt.temperature_id, d.day AS date, d.region,
        (round((CAST(d.consumption AS DOUBLE) / 1000.0) * 100.0) / 100.0 + 0.0) AS consumption_gwh,
        (round((CAST(d.thermal + d.nuclear + d.wind + d.solar + d.hydro + d.bio AS DOUBLE) / 1000.0) * 100.0) / 100.0 + 0.0) AS production_gwh,
        (round((CAST(d.thermal AS DOUBLE) / 1000.0) * 100.0) / 100.0 + 0.0) AS thermal_gwh, (round((CAST(d.nuclear AS DOUBLE) / 1000.0) * 100.0) / 100.0 + 0.0) AS nuclear_gwh, (round((CAST(d.solar AS DOUBLE) / 1000.0) * 100.0) / 100.0 + 0.0) AS solar_gwh, (round((CAST(d.hydro AS DOUBLE) / 1000.0) * 100.0) / 100.0 + 0.0) AS hydro_gwh, (round((CAST(d.bio AS DOUBLE) / 1000.0) * 100.0) / 100.0 + 0.0) AS bio_gwh, (round((CAST(d.wind AS DOUBLE) / 1000.0) * 100.0) / 100.0 + 0.0) AS wind_gwh, (round((CAST(d.pumping AS DOUBLE) / 1000.0) * 100.0) / 100.0 + 0.0) AS pumping_gwh, (round((CAST(d.exchanges AS DOUBLE) / 1000.0) * 100.0) / 100.0 + 0.0) AS exchanges_gwh,
        d.coverage_thermal, d.coverage_nuclear, d.coverage_wind, d.coverage_solar, d.coverage_hydro, d.coverage_bio,
        dt.degree, w.tmin, w.tmax, w.tmean
    FROM daily d
    JOIN dim_time t ON d.day = t.date
    JOIN dim_geography g ON d.region_code = g.region_code
    LEFT JOIN weather w ON d.day = w.day AND d.region_code = w.region_code
    LEFT JOIN dim_temperature dt ON round(w.tmean) + 0.0 = dt.degree
),
fact AS (
    SELECT time_id, geography_id, temperature_id, date, region, consumption_gwh, production_gwh,
        CASE WHEN consumption_gwh <> 0 THEN (round((100.0 * production_gwh / consumption_gwh) * 100.0) / 100.0 + 0.0) END AS coverage,
        thermal_gwh, nuclear_gwh, solar_gwh, hydro_gwh, bio_gwh, wind_gwh, pumping_gwh, exchanges_gwh,
        (round((solar_gwh + hydro_gwh + bio_gwh + wind_gwh) * 100.0) / 100.0 + 0.0) AS renewable_gwh,
        coverage_thermal, coverage_nuclear, coverage_wind, coverage_solar, coverage_hydro, coverage_bio, degree, tmin, tmax, tmean
    FROM gwh
)
SELECT * FROM fact
