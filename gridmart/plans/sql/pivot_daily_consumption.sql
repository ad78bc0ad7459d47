-- Daily consumption with one column per mainland region label.
SELECT CAST(ts AS DATE) AS day,
    CAST(coalesce(sum(CASE WHEN region = 'Auvergne-Rhône-Alpes' THEN consumption END), 0) AS BIGINT) AS auvergne_rhone_alpes,
    CAST(coalesce(sum(CASE WHEN region = 'Bourgogne-Franche-Comté' THEN consumption END), 0) AS BIGINT) AS bourgogne_franche_comte,
    CAST(coalesce(sum(CASE WHEN region = 'Bretagne' THEN consumption END), 0) AS BIGINT) AS bretagne,
    CAST(coalesce(sum(CASE WHEN region = 'Centre-Val de Loire' THEN consumption END), 0) AS BIGINT) AS centre_val_de_loire,
    CAST(coalesce(sum(CASE WHEN region = 'Grand Est' THEN consumption END), 0) AS BIGINT) AS grand_est,
    CAST(coalesce(sum(CASE WHEN region = 'Hauts-de-France' THEN consumption END), 0) AS BIGINT) AS hauts_de_france,
    CAST(coalesce(sum(CASE WHEN region = 'Île-de-France' THEN consumption END), 0) AS BIGINT) AS ile_de_france,
    CAST(coalesce(sum(CASE WHEN region = 'Normandie' THEN consumption END), 0) AS BIGINT) AS normandie,
    CAST(coalesce(sum(CASE WHEN region = 'Nouvelle-Aquitaine' THEN consumption END), 0) AS BIGINT) AS nouvelle_aquitaine,
    CAST(coalesce(sum(CASE WHEN region = 'Occitanie' THEN consumption END), 0) AS BIGINT) AS occitanie,
    CAST(coalesce(sum(CASE WHEN region = 'Pays de la Loire' THEN consumption END), 0) AS BIGINT) AS pays_de_la_loire,
    CAST(coalesce(sum(CASE WHEN region = 'Provence-Alpes-Côte d''Azur' THEN consumption END), 0) AS BIGINT) AS provence_alpes_cote_d_azur
FROM power_history
WHERE consumption IS NOT NULL
GROUP BY 1
