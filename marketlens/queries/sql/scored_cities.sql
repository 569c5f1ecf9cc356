-- uses: city_profiles
WITH rated AS (
    SELECT *,
        CASE affordability_class WHEN 'Très abordable' THEN 1 WHEN 'Abordable' THEN 0.8 WHEN 'Tendu' THEN 0.45
            WHEN 'Très tendu' THEN 0.15 END::DOUBLE AS sub_budget,
        CASE WHEN desserte_class IS NOT NULL THEN greatest(0,
            CASE desserte_class WHEN 'Hub majeur' THEN 1 WHEN 'Bien desservie' THEN 0.8 WHEN 'Desservie' THEN 0.55
                ELSE 0.1 END::DOUBLE - if(distance_gare_km > 2, least(0.4, (distance_gare_km - 2) * 0.05), 0)
        ) END AS sub_transport,
        CASE niveau_equipement WHEN 'Très équipée' THEN 1 WHEN 'Bien équipée' THEN 0.75 WHEN 'Équipée' THEN 0.5
            WHEN 'Sous-équipée' THEN 0.2 END::DOUBLE AS sub_services,
        CASE WHEN pct_moins25 IS NOT NULL THEN least(1, greatest(0, (pct_moins25 + pct_25_64 - 50) / 35)) END AS sub_jeune
    FROM city_profiles
)
SELECT *, (row_number() OVER (ORDER BY score DESC, code_commune))::INTEGER AS match_rank
FROM (
    SELECT *, coalesce(floor(
        100 * list_sum([60 * sub_budget, 50 * sub_transport, 40 * sub_services, 30 * sub_jeune])
        / list_sum([60 + 0 * sub_budget, 50 + 0 * sub_transport, 40 + 0 * sub_services, 30 + 0 * sub_jeune]) + 0.500000001
    ), 0)::INTEGER AS score
    FROM rated
)
