-- uses: parsed_transactions
SELECT file_departement, date_trunc('month', ingested_at)::DATE AS landing_month, count(*) AS nb_rows,
    count(*) - count(date_mutation) AS nb_bad_date,
    count(*) - count(valeur_fonciere) AS nb_bad_value,
    count(*) FILTER (longitude IS NULL OR latitude IS NULL) AS nb_no_position,
    count(*) FILTER (ingested_at::DATE - date_mutation > 365) AS nb_late,
    20 * greatest(nb_bad_date, nb_bad_value, nb_no_position) > nb_rows AS alert
FROM parsed_transactions
GROUP BY 1, 2
