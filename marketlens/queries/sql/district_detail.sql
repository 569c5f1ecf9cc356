-- uses: latest_districts
SELECT *
FROM latest_districts
JOIN (
    SELECT code_arrondissement, list(struct_pack(
        year, prix_m2_median, prix_m2_mean, surface_median, nb_transactions, affordability_years, affordability_class
    ) ORDER BY year) AS metrics_by_year
    FROM district_metrics_gold GROUP BY code_arrondissement
) USING (code_arrondissement)
