-- uses: price_by_type_gold
SELECT code_commune, type_local, nb_transactions, prix_m2_median,
    ((200 * nb_transactions + sum(nb_transactions) OVER city) // (2 * sum(nb_transactions) OVER city))::INTEGER AS share_pct,
    100 * prix_m2_median / max(prix_m2_median) OVER city AS price_pct_of_max
FROM price_by_type_gold
WINDOW city AS (PARTITION BY code_commune)
