-- uses: city_profiles
SELECT request, row_no, count(*) OVER (PARTITION BY request) AS total, (total + size - 1) // size AS pages,
    code_commune, nom_commune, code_departement, prix_m2_median, nb_transactions, population, affordability_years,
    revenu_median, distance_gare_km, pct_moins25
FROM (
    SELECT 1 AS request, 1 AS page, 50 AS size, row_number() OVER (ORDER BY prix_m2_median DESC, code_commune) AS row_no, *
    FROM city_profiles
    UNION ALL
    SELECT 2, 1, 50, row_number() OVER (ORDER BY affordability_years, code_commune), *
    FROM city_profiles WHERE code_departement = '59'
    UNION ALL
    SELECT 3, 2, 5, row_number() OVER (ORDER BY nom_commune, code_commune), *
    FROM city_profiles WHERE contains(lower(nom_commune), 'saint')
    UNION ALL
    SELECT 4, 3, 20, row_number() OVER (ORDER BY prix_m2_median, code_commune), * FROM city_profiles
)
QUALIFY (row_no - 1) // size + 1 = page
