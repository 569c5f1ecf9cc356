-- uses: city_profiles
SELECT code_departement, count(*) AS nb_cities,
    count(*) - count(population) AS no_population,
    count(*) - count(revenu_median) AS no_income,
    count(*) - count(pct_moins25) AS no_age_profile,
    count(*) - count(niveau_equipement) AS no_amenities,
    count(*) - count(desserte_class) AS no_transport,
    count(*) FILTER (old_census) AS old_population,
    count(*) FILTER (old_revenue) AS old_income,
    count(*) FILTER (incomplete) AS nb_incomplete,
    sum(if(incomplete, nb_transactions, 0))::BIGINT AS incomplete_transactions
FROM (
    SELECT *, insee_ref_year < max(insee_ref_year) OVER () AS old_census,
        revenu_ref_year < max(revenu_ref_year) OVER () AS old_revenue,
        population IS NULL OR revenu_median IS NULL OR pct_moins25 IS NULL OR niveau_equipement IS NULL
            OR desserte_class IS NULL AS incomplete
    FROM city_profiles
)
GROUP BY code_departement
