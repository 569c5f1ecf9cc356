-- uses: city_metrics_gold
SELECT year,
    (sum((round(COLUMNS('prix_m2|surface') * 100)::HUGEINT + 5) * nb_transactions) // sum(10 * nb_transactions))::DOUBLE / 10,
    sum(nb_transactions)::BIGINT AS nb_transactions
FROM city_metrics_gold
GROUP BY year
