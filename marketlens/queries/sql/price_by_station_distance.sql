-- uses: sale_nearest_station
WITH banded AS (
    SELECT code_departement, type_local, prix_m2,
        CASE WHEN distance_km <= 2 THEN '0-2' WHEN distance_km <= 5 THEN '2-5' WHEN distance_km <= 10 THEN '5-10'
            WHEN distance_km > 10 THEN '10-150' ELSE 'none' END AS distance_band,
        quantile_disc(prix_m2, 0.5) OVER (PARTITION BY code_departement, type_local) AS overall
    FROM single_dwelling_sales s JOIN sale_nearest_station n ON s.id_mutation IS NOT DISTINCT FROM n.id_mutation
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
)
SELECT code_departement, type_local, distance_band, count(*) AS nb_transactions,
    quantile_disc(prix_m2, 0.5) AS prix_m2_median,
    quantile_disc(prix_m2, 0.5) / overall AS price_ratio
FROM banded
GROUP BY code_departement, type_local, distance_band, overall
