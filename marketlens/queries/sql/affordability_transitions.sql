-- uses: city_metrics_gold
SELECT later.year, earlier.affordability_class AS class_before, later.affordability_class AS class_after,
    count(*) AS nb_cities, coalesce(sum(later.population), 0)::BIGINT AS population,
    favg(later.prix_m2_median / earlier.prix_m2_median) AS mean_price_ratio
FROM city_metrics_gold later
JOIN city_metrics_gold earlier ON earlier.code_commune = later.code_commune AND earlier.year = later.year - 1
WHERE class_before IS NOT NULL AND class_after IS NOT NULL
GROUP BY 1, 2, 3
