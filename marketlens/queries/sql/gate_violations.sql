-- uses: sales_silver, city_metrics_gold, age_profile_gold, commune_transport_gold, commune_services_gold
-- A rule is its name, type, severity, threshold and number of violations.
SELECT 'sales_silver' AS table_name, count(*) AS n, unnest([
    ('not_empty', 'volume', 'critical', 1000, NULL),
    ('core_columns_complete', 'completeness', 'critical', 0, count(*) - least(count(code_commune), count(date_mutation),
        count(type_local), count(surface_reelle_bati), count(valeur_fonciere), count(prix_m2))),
    ('prix_m2_in_range', 'range', 'critical', 0, count(*) - count(*) FILTER (prix_m2 BETWEEN 500 AND 20000)),
    ('surface_positive', 'range', 'critical', 0, count(*) - count(*) FILTER (surface_reelle_bati >= 9)),
    ('code_commune_format', 'regex', 'critical', 0,
        count(*) - count(*) FILTER (code_commune SIMILAR TO '2[AB][0-9]{3}|[0-9]{5}')),
    ('type_local_allowed', 'set', 'critical', 0, count(*) - count(*) FILTER (type_local IN ('Maison', 'Appartement'))),
    ('mutation_unique', 'uniqueness', 'warning', 1, count(*) - count(DISTINCT [id_mutation]))
]) AS rule
FROM sales_silver
UNION ALL
SELECT 'city_metrics_gold', count(*), unnest([
    ('not_empty', 'volume', 'critical', 30000, NULL),
    ('keys_complete', 'completeness', 'critical', 0,
        count(*) - least(count(code_commune), count(year), count(nom_commune), count(code_departement))),
    ('pk_unique', 'uniqueness', 'critical', 0, count(*) - count(DISTINCT (code_commune, year))),
    ('code_commune_format', 'regex', 'critical', 0,
        count(*) - count(*) FILTER (code_commune SIMILAR TO '2[AB][0-9]{3}|[0-9]{5}')),
    ('prix_m2_plausible', 'range', 'critical', 0, count(*) - count(*) FILTER (prix_m2_median BETWEEN 100 AND 100000)),
    ('type_commune_known', 'set', 'warning', 0,
        count(*) FILTER (type_commune NOT IN ('Village', 'Bourg', 'Petite ville', 'Ville moyenne', 'Grande ville'))),
    ('affordability_class_known', 'set', 'warning', 0,
        count(*) FILTER (affordability_class NOT IN ('Très abordable', 'Abordable', 'Tendu', 'Très tendu'))),
    ('population_plausible', 'range', 'warning', 0, count(*) FILTER (population NOT BETWEEN 1 AND 2500000))
])
FROM city_metrics_gold
UNION ALL
SELECT 'age_profile_gold', count(*), unnest([
    ('not_empty', 'volume', 'critical', 30000, NULL),
    ('keys_complete', 'completeness', 'critical', 0,
        count(*) - least(count(code_commune), count(year), count(population_total))),
    ('pk_unique', 'uniqueness', 'critical', 0, count(*) - count(DISTINCT (code_commune, year))),
    ('pct_moins25_range', 'range', 'critical', 0, count(*) - count(*) FILTER (pct_moins25 BETWEEN 0 AND 100)),
    ('pct_25_64_range', 'range', 'critical', 0, count(*) - count(*) FILTER (pct_25_64 BETWEEN 0 AND 100)),
    ('pct_65plus_range', 'range', 'critical', 0, count(*) - count(*) FILTER (pct_65plus BETWEEN 0 AND 100)),
    ('part_femmes_sane', 'range', 'warning', 1, count(*) - count(*) FILTER (part_femmes BETWEEN 20 AND 80))
])
FROM age_profile_gold
UNION ALL
SELECT 'commune_transport_gold', count(*), unnest([
    ('not_empty', 'volume', 'critical', 2000, NULL),
    ('keys_complete', 'completeness', 'critical', 0, count(*) - count(code_commune)),
    ('pk_unique', 'uniqueness', 'critical', 0, count(*) - count(DISTINCT [code_commune])),
    ('code_commune_format', 'regex', 'critical', 0,
        count(*) - count(*) FILTER (code_commune SIMILAR TO '2[AB][0-9]{3}|[0-9]{5}')),
    ('desserte_class_known', 'set', 'warning', 0,
        count(*) FILTER (desserte_class NOT IN ('Hub majeur', 'Bien desservie', 'Desservie', 'Non desservie'))),
    ('distance_gare_in_range', 'range', 'warning', 0, count(*) FILTER (distance_gare_km NOT BETWEEN 0 AND 150))
])
FROM commune_transport_gold
UNION ALL
SELECT 'commune_services_gold', count(*), unnest([
    ('not_empty', 'volume', 'critical', 30000, NULL),
    ('keys_complete', 'completeness', 'critical', 0, count(*) - least(count(code_commune), count(year))),
    ('pk_unique', 'uniqueness', 'critical', 0, count(*) - count(DISTINCT [code_commune])),
    ('code_commune_format', 'regex', 'critical', 0,
        count(*) - count(*) FILTER (code_commune SIMILAR TO '2[AB][0-9]{3}|[0-9]{5}')),
    ('nb_total_non_negative', 'range', 'critical', 0, count(*) - count(*) FILTER (nb_total >= 0)),
    ('niveau_equipement_known', 'set', 'warning', 0,
        count(*) FILTER (niveau_equipement NOT IN ('Sous-équipée', 'Équipée', 'Bien équipée', 'Très équipée')))
])
FROM commune_services_gold
