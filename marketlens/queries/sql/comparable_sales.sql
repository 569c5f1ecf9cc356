-- uses: sales_silver
WITH placed AS MATERIALIZED (
    SELECT * FROM sales_silver WHERE date_mutation IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
nearest AS (
    SELECT s.id_mutation AS sale, c.id_mutation AS other, c.prix_m2 AS price,
        floor(0.5 + 1000 * (12742 * asin(sqrt(least(1, sin(radians(c.latitude - s.latitude) / 2) ^ 2
            + cos(radians(s.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - s.longitude) / 2) ^ 2
        )))))::INTEGER AS metres
    FROM placed s JOIN placed c USING (type_local)
    WHERE s.date_mutation - c.date_mutation BETWEEN 1 AND 365 AND metres <= 2000
    QUALIFY row_number() OVER (PARTITION BY sale ORDER BY metres, other) <= 5
)
SELECT id_mutation,
    coalesce(list(other ORDER BY metres, other) FILTER (metres IS NOT NULL), []) AS comparable_ids,
    count(metres)::INTEGER AS nb_comparables, max(metres) AS farthest_m,
    quantile_disc(price, 0.5) AS comparable_prix_m2, prix_m2 / comparable_prix_m2 AS price_ratio
FROM placed LEFT JOIN nearest ON sale IS NOT DISTINCT FROM id_mutation
GROUP BY id_mutation, prix_m2
