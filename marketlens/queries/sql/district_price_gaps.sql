-- uses: district_metrics_gold, city_metrics_gold
SELECT code_arrondissement, d.year, code_commune_parent, d.prix_m2_median, c.prix_m2_median AS city_prix_m2_median,
    (round(20000 * d.prix_m2_median + 100 * c.prix_m2_median)::BIGINT // round(200 * c.prix_m2_median)::BIGINT - 100)::INTEGER
        AS gap_pct,
    100 * d.nb_transactions / c.nb_transactions AS sales_share_pct,
    (rank() OVER (PARTITION BY code_commune_parent, d.year ORDER BY d.prix_m2_median DESC))::INTEGER AS price_rank
FROM district_metrics_gold d JOIN city_metrics_gold c ON c.code_commune = code_commune_parent AND c.year = d.year
