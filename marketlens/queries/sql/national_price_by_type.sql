-- uses: price_by_type_gold
SELECT 'FR' AS code_commune, type_local,
    (sum((round(COLUMNS('median') * 100)::HUGEINT + 5) * nb_transactions) // sum(10 * nb_transactions))::DOUBLE / 10,
    sum(nb_transactions)::BIGINT AS nb_transactions
FROM price_by_type_gold
GROUP BY type_local
