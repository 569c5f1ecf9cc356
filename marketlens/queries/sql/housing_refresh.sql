-- uses: gate_verdicts, district_metrics_gold, price_trend_gold, price_by_type_gold
SELECT * FROM (
    SELECT 'sales_silver' AS table_name, count(*) AS nb_rows FROM sales_silver
    UNION ALL SELECT 'population_silver', count(*) FROM population_silver
    UNION ALL SELECT 'age_sex_silver', count(*) FROM age_sex_silver
    UNION ALL SELECT 'income_silver', count(*) FROM income_silver
    UNION ALL SELECT 'city_metrics_gold', count(*) FROM city_metrics_gold
    UNION ALL SELECT 'district_metrics_gold', count(*) FROM district_metrics_gold
    UNION ALL SELECT 'price_trend_gold', count(*) FROM price_trend_gold
    UNION ALL SELECT 'price_by_type_gold', count(*) FROM price_by_type_gold
    UNION ALL SELECT 'age_profile_gold', count(*) FROM age_profile_gold
)
LEFT JOIN gate_verdicts USING (table_name)
