-- uses: city_metrics_gold
WITH earlier AS (
    SELECT city AS code_commune, year, count(*) AS nb_transactions, quantile_disc(prix_m2, 0.5) AS prix_m2_median,
        ((2 * sum(round(prix_m2 * 100)::BIGINT) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS prix_m2_mean
    FROM (
        SELECT * FROM dwelling_rows WHERE ingested_at < TIMESTAMP '2025-07-01'
        QUALIFY count(*) OVER (PARTITION BY id_mutation) = 1 AND plausible
    )
    WHERE city IS NOT NULL AND year IS NOT NULL
    GROUP BY city, year
)
SELECT code_commune, year,
    CASE WHEN b.nb_transactions IS NULL THEN 'insert' WHEN a.nb_transactions IS NULL THEN 'delete' ELSE 'update' END AS change,
    b.nb_transactions AS nb_transactions_before, a.nb_transactions AS nb_transactions_after,
    b.prix_m2_median AS prix_m2_median_before, a.prix_m2_median AS prix_m2_median_after,
    b.prix_m2_mean AS prix_m2_mean_before, a.prix_m2_mean AS prix_m2_mean_after
FROM earlier b FULL JOIN city_metrics_gold a USING (code_commune, year)
WHERE [b.nb_transactions, b.prix_m2_median, b.prix_m2_mean] IS DISTINCT FROM [a.nb_transactions, a.prix_m2_median, a.prix_m2_mean]
