-- uses: district_metrics_gold
SELECT * EXCLUDE (period_start, period_end)
FROM district_metrics_gold
QUALIFY year = max(year) OVER (PARTITION BY code_arrondissement)
