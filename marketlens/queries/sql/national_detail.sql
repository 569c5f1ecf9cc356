-- uses: national_headline, national_by_year, national_monthly_trend
SELECT code_commune, 'France entière' AS nom_commune, * EXCLUDE (code_commune),
    (SELECT coalesce(list(y ORDER BY y.year), []) FROM national_by_year y) AS metrics_by_year,
    (SELECT coalesce(list(m ORDER BY m.year, m.month), []) FROM national_monthly_trend m) AS trend
FROM national_headline
