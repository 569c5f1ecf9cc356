SELECT 'gares' AS export_name, 'sncf/gares.json' AS object_key, 'gares-de-voyageurs' AS dataset,
    count(*) AS nb_records, count(DISTINCT codes_uic) AS nb_codes, coalesce(sum(length(nom)), 0)::BIGINT AS name_chars,
    count(*) FILTER (isfinite(position_geographique.lon)) + count(*) FILTER (isfinite(position_geographique.lat)) AS nb_numbers
FROM stations
UNION ALL
SELECT 'frequentation', 'sncf/frequentation.json', 'frequentation-gares',
    count(*), count(DISTINCT code_uic_complet), coalesce(sum(length(nom_gare)), 0)::BIGINT,
    count(total_voyageurs_2024) + count(total_voyageurs_2023) + count(total_voyageurs_2022)
FROM station_traffic
