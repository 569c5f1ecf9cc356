-- uses: dwelling_rows
SELECT file_year, file_departement, outcome, count(*) AS nb_rows
FROM (
    SELECT file_year, file_departement,
        CASE WHEN nature_mutation = 'Vente' THEN 'not_a_dwelling' ELSE 'not_a_sale' END AS outcome
    FROM mutations
    WHERE (nature_mutation = 'Vente' AND type_local IN ('Maison', 'Appartement')) IS NOT TRUE
    UNION ALL
    SELECT file_year, file_departement,
        CASE WHEN count(*) OVER (PARTITION BY id_mutation) > 1 THEN 'several_dwellings'
            WHEN coalesce(surface_reelle_bati, 0) <= 9 THEN 'bad_surface'
            WHEN coalesce(valeur_fonciere, 0) <= 0 THEN 'bad_value'
            WHEN prix_m2 < 500 THEN 'price_too_low'
            WHEN prix_m2 > 20000 THEN 'price_too_high'
            ELSE 'kept' END
    FROM dwelling_rows
)
GROUP BY ALL
