-- uses: price_trend_gold
SELECT code_commune, points[1].year AS last_year, points[1].month AS last_month, points[1].price AS last_price,
    100 * (last_price - points[2].price) / points[2].price AS change_last_pct,
    len(points)::INTEGER AS nb_points,
    CASE WHEN nb_points > 1 THEN (200 * points[1].cents + points[-1].cents) // (2 * points[-1].cents) - 100 END::INTEGER
        AS change_12_pct
FROM (
    SELECT code_commune, list(
        {'year': year, 'month': month, 'price': prix_m2_median, 'cents': round(prix_m2_median * 100)::BIGINT}
        ORDER BY year DESC, month DESC
    )[1:12] AS points
    FROM price_trend_gold
    GROUP BY code_commune
)
