-- Geography dimension of the codes and labels seen.
WITH dim_geography AS (
    SELECT CAST(row_number() OVER (ORDER BY region_code, region NULLS LAST) AS BIGINT) AS geography_id,
        'France' AS country, CASE
        WHEN region IN ('Île-de-France') THEN 'IdF'
        WHEN region IN ('Hauts-de-France', 'Grand Est', 'Bourgogne-Franche-Comté') THEN 'NE'
        WHEN region IN ('Bretagne', 'Normandie', 'Pays de la Loire', 'Centre-Val de Loire') THEN 'NO'
        WHEN region IN ('Nouvelle-Aquitaine', 'Occitanie') THEN 'SO'
        WHEN region IN ('Auvergne-Rhône-Alpes', 'Provence-Alpes-Côte d''Azur') THEN 'SE'
        ELSE 'Autre' END AS zone, region_code, region
    FROM (SELECT DISTINCT region_code, region FROM power_history WHERE consumption IS NOT NULL)
)
SELECT * FROM dim_geography
