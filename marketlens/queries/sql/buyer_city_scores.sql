-- uses: scored_cities
-- The brute-force definition, in which every buyer rates every city.
WITH buyers AS (
    SELECT buyer_id,
        CASE WHEN isfinite(budget_total) THEN budget_total END AS budget,
        CASE WHEN isfinite(surface) AND surface > 0 THEN budget / surface END AS target_price,
        CASE WHEN isfinite(distance_gare_max) THEN distance_gare_max END AS max_km,
        ['Non desservie', 'Desservie', 'Bien desservie', 'Hub majeur'] AS rail,
        ['Sous-équipée', 'Équipée', 'Bien équipée', 'Très équipée'] AS equipment,
        list_position(rail, desserte_min) AS min_rail,
        list_position(equipment, equipement_min) AS min_equipment,
        [if(w > 0, w, NULL) FOR w IN [coalesce(weight_budget, 60), coalesce(weight_transport, 50),
            coalesce(weight_services, 40), coalesce(weight_jeune, 30)]] AS weights,
        (SELECT list(struct_pack(code_commune, code_departement, prix_m2_median, desserte_class, niveau_equipement,
            distance_gare_km, sub_budget, sub_transport, sub_services, sub_jeune)) FROM scored_cities) AS cities
    FROM buyer_profiles
), rated AS (
    SELECT *, [
        if(target_price IS NULL, c.sub_budget, least(1, greatest(0, (target_price / c.prix_m2_median - 0.6) / 0.9))),
        c.sub_transport, c.sub_services, c.sub_jeune
    ] AS subs
    FROM (SELECT * EXCLUDE (cities), unnest(cities) AS c FROM buyers)
)
SELECT buyer_id, budget, c.code_commune AS code_commune, c.code_departement AS code_departement, c.prix_m2_median AS price,
    coalesce(floor(100 * list_sum([weights[i] * subs[i] FOR i IN [1, 2, 3, 4]])
        / list_sum([weights[i] + 0 * subs[i] FOR i IN [1, 2, 3, 4]]) + 0.500000001), 0)::INTEGER AS score,
    coalesce((min_rail IS NULL OR list_position(rail, c.desserte_class) >= min_rail)
        AND (min_equipment IS NULL OR list_position(equipment, c.niveau_equipement) >= min_equipment)
        AND (max_km IS NULL OR c.distance_gare_km <= max_km), false) AS passes
FROM rated
