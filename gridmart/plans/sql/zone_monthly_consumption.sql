-- Monthly consumption per zone with its year-on-year change.
WITH m AS (
    SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, CASE
        WHEN region IN ('Île-de-France') THEN 'IdF'
        WHEN region IN ('Hauts-de-France', 'Grand Est', 'Bourgogne-Franche-Comté') THEN 'NE'
        WHEN region IN ('Bretagne', 'Normandie', 'Pays de la Loire', 'Centre-Val de Loire') THEN 'NO'
        WHEN region IN ('Nouvelle-Aquitaine', 'Occitanie') THEN 'SO'
        WHEN region IN ('Auvergne-Rhône-Alpes', 'Provence-Alpes-Côte d''Azur') THEN 'SE'
        ELSE 'Autre' END AS zone,
        CAST(sum(consumption) AS DOUBLE) / 1000.0 AS consumption_gwh
    FROM power_history WHERE consumption IS NOT NULL GROUP BY 1, 2
)
SELECT m.month_start, m.zone, m.consumption_gwh, p.consumption_gwh AS previous_year_gwh,
    CASE WHEN p.consumption_gwh <> 0 THEN 100.0 * (m.consumption_gwh - p.consumption_gwh) / p.consumption_gwh END AS change_pct
FROM m LEFT JOIN m p ON p.zone = m.zone AND CAST(p.month_start + INTERVAL 12 MONTH AS DATE) = m.month_start
