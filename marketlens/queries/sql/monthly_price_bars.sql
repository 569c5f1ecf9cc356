-- uses: price_trend_gold
SELECT m.code_commune, m.month::INTEGER AS month, years[1] AS current_year, years[2] AS previous_year,
    latest.prix_m2_median AS current_price, earlier.prix_m2_median AS previous_price
FROM (
    SELECT code_commune, list(DISTINCT year ORDER BY year DESC) AS years, unnest(range(1, 13)) AS month
    FROM price_trend_gold GROUP BY code_commune
) m
LEFT JOIN price_trend_gold latest ON latest.code_commune = m.code_commune AND latest.month = m.month AND latest.year = years[1]
LEFT JOIN price_trend_gold earlier
    ON earlier.code_commune = m.code_commune AND earlier.month = m.month AND earlier.year = years[2]
