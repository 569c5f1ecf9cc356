-- uses: sales_silver, latest_cities
SELECT c.code_commune, s.year, type_local,
    CASE WHEN surface_reelle_bati < 40 THEN '0-40' WHEN surface_reelle_bati < 80 THEN '40-80'
        WHEN surface_reelle_bati < 120 THEN '80-120' ELSE '120+' END AS surface_band,
    count(*) AS nb_transactions, quantile_disc(prix_m2, 0.5) AS prix_m2_median, favg(prix_m2) AS prix_m2_mean
FROM latest_cities c, sales_silver s
WHERE s.year IS NOT NULL AND c.longitude + c.latitude + s.longitude + s.latitude IS NOT NULL
    AND 12742 * asin(sqrt(least(1, greatest(0, sin(radians(s.latitude - c.latitude) / 2) ^ 2
        + cos(radians(c.latitude)) * cos(radians(s.latitude)) * sin(radians(s.longitude - c.longitude) / 2) ^ 2)))) <= 10
GROUP BY ALL
