-- uses: dwelling_rows
WITH dwellings AS (
    SELECT id_mutation, exact_surface, min(code_commune) AS code_commune, max(valeur_fonciere) AS valeur_fonciere,
        arg_max_null(exact_value, valeur_fonciere) AS exact_value
    FROM dwelling_rows
    GROUP BY id_mutation, id_parcelle, type_local, exact_surface, nombre_pieces_principales
)
SELECT id_mutation, min(code_commune) AS code_commune, count(*) AS nb_dwellings,
    sum(exact_surface)::DOUBLE / 1e12 AS total_surface,
    max(valeur_fonciere) AS valeur_fonciere,
    ((200 * arg_max_null(exact_value, valeur_fonciere) + sum(exact_surface))
        // nullif(2 * sum(exact_surface), 0))::DOUBLE / 100 AS prix_m2
FROM dwellings
GROUP BY id_mutation
HAVING count(*) > 1 AND min(coalesce(exact_surface, 0)) > 9000000000000 AND prix_m2 BETWEEN 500 AND 20000
