-- uses: single_dwelling_sales
SELECT code_departement, year, count(*) AS nb_sales, count(*) FILTER (days >= 180) AS nb_resales,
    quantile_disc(round_even(1000 * (ratio ^ (365.25::DOUBLE / days) - 1), 0) / 10, 0.5) FILTER (days >= 180) AS yearly_growth_pct,
    (quantile_disc(days, 0.5) FILTER (days >= 180))::INTEGER AS days_held
FROM (
    SELECT *, prix_m2 / lag(prix_m2) OVER dwelling AS ratio, date_mutation - lag(date_mutation) OVER dwelling AS days
    FROM single_dwelling_sales
    WHERE id_parcelle IS NOT NULL AND date_mutation IS NOT NULL
    WINDOW dwelling AS (
        PARTITION BY id_parcelle, type_local, surface_reelle_bati, nombre_pieces_principales,
            upper(trim(coalesce(adresse_numero, ''), ' ')), upper(trim(coalesce(adresse_nom_voie, ''), ' '))
        ORDER BY date_mutation, id_mutation NULLS FIRST
    )
)
GROUP BY code_departement, year
