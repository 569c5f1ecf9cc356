-- uses: single_dwelling_sales
SELECT city AS code_commune, year, month, list_sort(list(prix_m2))[(count(*) + 1) // 2] AS prix_m2_median,
    count(*) AS nb_transactions
FROM single_dwelling_sales
WHERE city IS NOT NULL AND year IS NOT NULL
GROUP BY city, year, month
