-- Monthly production (pumping included) and consumption statistics per region label, year 2020.
WITH readings AS (
    SELECT
        CAST(date_trunc('month', ts) AS DATE) AS month_start,
        region,
        consumption,
        coalesce(thermal, 0) + coalesce(nuclear, 0) + coalesce(solar, 0) + coalesce(hydro, 0)
            + coalesce(pumping, 0) + coalesce(bio, 0)
            + coalesce(CASE WHEN wind IN ('ND', '-') THEN NULL ELSE CAST(trim(wind) AS BIGINT) END, 0)
            AS production
    FROM power_history
    WHERE consumption IS NOT NULL
      AND ts >= TIMESTAMP '2020-01-01 00:00:00' AND ts < TIMESTAMP '2021-01-01 00:00:00'
)
SELECT
    month_start,
    strftime(month_start, '%B') AS month_name,
    region,
    CAST(min(production) AS BIGINT) AS min_production,
    round(avg(production)) + 0.0 AS avg_production,
    CAST(max(production) AS BIGINT) AS max_production,
    CAST(sum(production) AS DOUBLE) / 1000.0 AS production_gwh,
    CAST(min(consumption) AS BIGINT) AS min_consumption,
    round(avg(consumption)) + 0.0 AS avg_consumption,
    CAST(max(consumption) AS BIGINT) AS max_consumption,
    CAST(sum(consumption) AS DOUBLE) / 1000.0 AS consumption_gwh
FROM readings
GROUP BY month_start, region
