-- Time dimension of the observed reading days.
WITH dim_time AS (
    SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS time_id, d AS date,
        CAST(day(d) AS INTEGER) AS day_of_month, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
        CAST(quarter(d) AS INTEGER) AS quarter, CASE WHEN month(d) IN (12, 1, 2) THEN 'Hiver' WHEN month(d) IN (3, 4, 5) THEN 'Printemps' WHEN month(d) IN (6, 7, 8) THEN 'Été' ELSE 'Automne' END AS season,
        list_extract(['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre', 'Octobre', 'Novembre', 'Décembre'], month(d)) AS month_name,
        CAST(dayofweek(d) AS INTEGER) AS weekday, dayname(d) AS weekday_name, dayofweek(d) IN (0, 6) AS is_weekend
    FROM (SELECT DISTINCT CAST(ts AS DATE) AS d FROM power_history WHERE consumption IS NOT NULL)
)
SELECT * FROM dim_time
