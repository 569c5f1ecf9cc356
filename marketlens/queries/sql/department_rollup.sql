-- uses: scored_cities
SELECT code_departement, count(*) AS nb_cities,
    favg(prix_m2_median) AS prix_m2_median, favg(pct_moins25) AS pct_moins25, favg(pct_25_64) AS pct_25_64,
    first(affordability_class ORDER BY same_affordability DESC, match_rank) AS affordability_class,
    first(desserte_class ORDER BY same_rail DESC, match_rank) AS desserte_class,
    first(niveau_equipement ORDER BY same_equipment DESC, match_rank) AS niveau_equipement,
    ((2 * sum(score) + count(*)) // (2 * count(*)))::INTEGER AS score,
    arg_min(code_commune, match_rank) AS best_code_commune
FROM (
    SELECT *,
        count(affordability_class) OVER (PARTITION BY code_departement, affordability_class) AS same_affordability,
        count(desserte_class) OVER (PARTITION BY code_departement, desserte_class) AS same_rail,
        count(niveau_equipement) OVER (PARTITION BY code_departement, niveau_equipement) AS same_equipment
    FROM scored_cities
    WHERE code_departement IS NOT NULL
)
GROUP BY code_departement
