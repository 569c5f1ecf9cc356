-- uses: price_trend_gold
SELECT year, month,
    (sum((round(prix_m2_median * 100)::HUGEINT + 5) * nb_transactions) // sum(10 * nb_transactions))::DOUBLE / 10
        AS prix_m2_median,
    sum(nb_transactions)::BIGINT AS nb_transactions
FROM price_trend_gold
GROUP BY year, month
