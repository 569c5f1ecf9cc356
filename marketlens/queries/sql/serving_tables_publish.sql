-- uses: city_metrics_gold, district_metrics_gold, price_trend_gold, price_by_type_gold, age_profile_gold, stations_gold, commune_transport_gold, commune_services_gold
WITH markets AS (
    SELECT 'city_metrics_gold' AS source_table, nom_commune AS name, * FROM city_metrics_gold
    UNION ALL BY NAME
    SELECT 'district_metrics_gold' AS source_table, nom_arrondissement AS name, * FROM district_metrics_gold
),
judged AS (
    SELECT source_table, nb_transactions AS control,
        name IS NULL OR code_departement IS NULL OR length(code_departement) > 3 OR abs(revenu_median) >= 1e10
        OR surface_median >= 1e6 OR greatest(abs(affordability_years), abs(m2_par_an)) >= 1e5
        OR abs(population) >= 2 ^ 31 OR greatest(abs(insee_ref_year), abs(revenu_ref_year)) >= 2 ^ 15 AS broken
    FROM markets
    UNION ALL
    SELECT 'price_trend_gold', nb_transactions, false FROM price_trend_gold
    UNION ALL
    SELECT 'price_by_type_gold', nb_transactions, surface_median >= 1e6 FROM price_by_type_gold
    UNION ALL
    SELECT 'age_profile_gold', population_total, year IS NULL OR abs(year) >= 2 ^ 15 OR population_total >= 2 ^ 31
        OR greatest(abs(pct_moins25), abs(pct_25_64), abs(pct_65plus), abs(part_femmes)) >= 1000
    FROM age_profile_gold
    UNION ALL
    SELECT 'stations_gold', frequentation,
        nom_gare IS NULL OR length(code_uic) > 10 OR length(segment_drg) > 2 OR abs(frequentation) >= 2 ^ 31
    FROM stations_gold
    UNION ALL
    SELECT 'commune_transport_gold', nb_gares, length(best_segment_drg) > 2 OR length(gare_proche_uic) > 10
    FROM commune_transport_gold
    UNION ALL
    SELECT 'commune_services_gold', nb_total,
        abs(year) >= 2 ^ 15 OR greatest(*COLUMNS('^nb_')) >= 2 ^ 31 OR -least(*COLUMNS('^nb_')) >= 2 ^ 31
    FROM commune_services_gold
)
SELECT target_table, source_table,
    count(judged.source_table) FILTER (broken IS NOT TRUE) AS nb_loaded, count(*) FILTER (broken) AS nb_rejected,
    coalesce(sum(control) FILTER (broken IS NOT TRUE), 0)::BIGINT AS control_total
FROM (VALUES
    ('market.city_metrics', 'city_metrics_gold'), ('market.arrondissement_metrics', 'district_metrics_gold'),
    ('market.city_price_trend', 'price_trend_gold'), ('market.housing_price_by_type', 'price_by_type_gold'),
    ('demographics.commune_profile', 'age_profile_gold'), ('mobility.gares', 'stations_gold'),
    ('mobility.commune_transport', 'commune_transport_gold'), ('services.commune_equipements', 'commune_services_gold')
) AS targets(target_table, source_table)
LEFT JOIN judged USING (source_table)
GROUP BY ALL
