-- uses: city_profiles, price_trend_gold
SELECT *
FROM city_profiles
JOIN (
    SELECT code_commune,
        list(struct_pack(year, prix_m2_median, prix_m2_mean, surface_median, nb_transactions) ORDER BY year) AS metrics_by_year
    FROM city_metrics_gold GROUP BY code_commune
) USING (code_commune)
JOIN (
    SELECT code_commune, list(struct_pack(year, month, prix_m2_median, nb_transactions) ORDER BY year, month) AS trend
    FROM price_trend_gold GROUP BY code_commune
) USING (code_commune)
