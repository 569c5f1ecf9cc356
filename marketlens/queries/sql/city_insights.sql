-- uses: national_headline, price_momentum
WITH compared AS (
    SELECT *, (round(20000 * prix_m2_median)::BIGINT + national_cents) // (2 * national_cents) - 100 AS gap
    FROM (SELECT *, round(100 * (SELECT prix_m2_median FROM national_headline))::BIGINT AS national_cents FROM city_profiles)
)
SELECT code_commune, 'affordability' AS category,
    if(affordability_class IN ('Très abordable', 'Abordable'), 'positive', 'warning') AS tone,
    round(10 * (affordability_years - (SELECT affordability_years FROM national_headline))) / 10 AS figure
FROM compared WHERE affordability_class IS NOT NULL
UNION ALL
SELECT code_commune, 'market', CASE WHEN gap > 5 THEN 'warning' WHEN gap < -5 THEN 'positive' ELSE 'neutral' END, gap
FROM compared
UNION ALL
SELECT code_commune, 'transport',
    CASE desserte_class WHEN 'Non desservie' THEN 'warning' WHEN 'Desservie' THEN 'neutral' ELSE 'positive' END,
    distance_gare_km
FROM compared WHERE desserte_class IS NOT NULL
UNION ALL
SELECT code_commune, 'amenities',
    CASE niveau_equipement WHEN 'Sous-équipée' THEN 'warning' WHEN 'Équipée' THEN 'neutral' ELSE 'positive' END,
    nb_total_equipements
FROM compared WHERE niveau_equipement IS NOT NULL
UNION ALL
SELECT code_commune, 'demographics', if(pct_moins25 >= 25 AND pct_25_64 >= 45, 'positive', 'neutral'), pct_moins25
FROM compared WHERE pct_moins25 IS NOT NULL
UNION ALL
SELECT code_commune, 'trend',
    CASE WHEN change_12_pct > 3 THEN 'warning' WHEN change_12_pct < -3 THEN 'positive' ELSE 'neutral' END, change_12_pct
FROM price_momentum WHERE change_12_pct IS NOT NULL
