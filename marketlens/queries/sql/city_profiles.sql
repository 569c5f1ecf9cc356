-- uses: latest_cities, commune_transport_gold, commune_services_gold, age_profile_gold
SELECT c.*, nb_gares, distance_gare_km, gare_proche_nom, desserte_class, niveau_equipement,
    nb_total AS nb_total_equipements, nb_sante, nb_commerces, nb_enseignement, nb_supermarche,
    pct_moins25, pct_25_64, pct_65plus
FROM latest_cities c
LEFT JOIN commune_transport_gold USING (code_commune)
LEFT JOIN commune_services_gold USING (code_commune)
LEFT JOIN (SELECT * FROM age_profile_gold QUALIFY year = max(year) OVER (PARTITION BY code_commune)) USING (code_commune)
