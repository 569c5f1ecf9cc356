-- uses: latest_cities
SELECT code_departement,
    (row_number() OVER (PARTITION BY code_departement ORDER BY nb_transactions DESC, code_commune))::INTEGER
        AS department_rank,
    code_commune, nom_commune, year, nb_transactions, prix_m2_median,
    row_number() OVER (ORDER BY nb_transactions DESC, code_commune) <= 4 AS popular
FROM latest_cities
QUALIFY department_rank <= 200 AND code_departement IS NOT NULL
