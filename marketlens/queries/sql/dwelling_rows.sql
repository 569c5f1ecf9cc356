-- uses: parsed_transactions
SELECT *, coalesce(surface_reelle_bati > 9 AND valeur_fonciere > 0 AND prix_m2 BETWEEN 500 AND 20000, false) AS plausible
FROM (
    SELECT *,
        year(date_mutation)::INTEGER AS year,
        month(date_mutation)::INTEGER AS month,
        coalesce(
            ((200 * exact_value + exact_surface) // nullif(2 * exact_surface, 0))::DOUBLE / 100,
            valeur_fonciere / nullif(surface_reelle_bati, 0)
        ) AS prix_m2,
        CASE WHEN code_commune LIKE '751%' THEN '75056' WHEN code_commune LIKE '6938%' THEN '69123'
            WHEN code_commune LIKE '132%' THEN '13055' ELSE code_commune END AS city
    FROM parsed_transactions
    WHERE nature_mutation = 'Vente' AND type_local IN ('Maison', 'Appartement')
)
