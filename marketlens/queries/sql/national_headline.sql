-- uses: city_profiles
WITH cents AS (
    SELECT sum(population) AS people, sum(nb_transactions) AS sales,
        sum(round(COLUMNS('revenu_median|affordability_years|m2_par_an|pct_') * 100)::HUGEINT * population),
        sum(round(COLUMNS('prix_m2|surface') * 100)::HUGEINT * nb_transactions)
    FROM city_profiles
), means AS (
    SELECT 'FR' AS code_commune,
        ((revenu_median + sign(revenu_median) * 50 * abs(people)) // nullif(100 * people, 0))::DOUBLE AS revenu_median,
        ((COLUMNS('afford|m2_par|pct_') + sign(COLUMNS('afford|m2_par|pct_')) * 5 * abs(people))
            // nullif(10 * people, 0))::DOUBLE / 10,
        ((COLUMNS('prix_m2|surface') + 5 * sales) // (10 * sales))::DOUBLE / 10
    FROM cents
), totals AS (
    SELECT 'FR' AS code_commune, max(COLUMNS('year$')), sum(COLUMNS('^(population|nb_)'))::BIGINT FROM city_profiles
)
SELECT code_commune, year, population, insee_ref_year, revenu_median, revenu_ref_year, affordability_years, m2_par_an,
    (SELECT affordability_class FROM city_profiles WHERE affordability_class IS NOT NULL
        GROUP BY 1 ORDER BY sum(nb_transactions) DESC, 1 LIMIT 1) AS affordability_class,
    prix_m2_median, prix_m2_mean, surface_median, nb_transactions, nb_gares,
    (SELECT desserte_class FROM city_profiles WHERE desserte_class IS NOT NULL
        GROUP BY 1 ORDER BY sum(nb_transactions) DESC, 1 LIMIT 1) AS desserte_class,
    (SELECT niveau_equipement FROM city_profiles WHERE niveau_equipement IS NOT NULL
        GROUP BY 1 ORDER BY sum(nb_transactions) DESC, 1 LIMIT 1) AS niveau_equipement,
    nb_total_equipements, nb_sante, nb_commerces, nb_enseignement, nb_supermarche, pct_moins25, pct_25_64, pct_65plus
FROM means JOIN totals USING (code_commune)
