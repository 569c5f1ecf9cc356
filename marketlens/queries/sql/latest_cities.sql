-- uses: city_metrics_gold
SELECT * EXCLUDE (period_start, period_end) FROM city_metrics_gold QUALIFY year = max(year) OVER (PARTITION BY code_commune)
