-- uses: single_dwelling_sales
SELECT city AS code_commune, type_local,
    list_sort(list(prix_m2))[(count(*) + 1) // 2] AS prix_m2_median,
    ((list_sort(list(exact_surface))[(count(*) + 1) // 2] + 5000000000) // 10000000000)::DOUBLE / 100 AS surface_median,
    count(*) AS nb_transactions
FROM single_dwelling_sales
WHERE city IS NOT NULL
GROUP BY city, type_local
