-- uses: latest_districts
SELECT request, row_no, count(*) OVER (PARTITION BY request) AS total, (total + size - 1) // size AS pages,
    code_arrondissement, year, nom_arrondissement, code_commune_parent, prix_m2_median, nb_transactions, population,
    revenu_median, affordability_years
FROM (
    SELECT 1 AS request, 1 AS page, 50 AS size, row_number() OVER (ORDER BY code_arrondissement) AS row_no, *
    FROM latest_districts
    UNION ALL
    SELECT 2, 2, 8, row_number() OVER (ORDER BY prix_m2_median DESC, code_arrondissement), *
    FROM latest_districts WHERE code_commune_parent = '75056'
    UNION ALL
    SELECT 3, 1, 50, row_number() OVER (ORDER BY affordability_years, code_arrondissement), *
    FROM latest_districts WHERE code_departement = '13'
)
QUALIFY (row_no - 1) // size + 1 = page
