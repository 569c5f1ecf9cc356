SELECT 'dvf/year=' || file_year || '/departement=' || file_departement AS folder, file_year, file_departement,
    count(*) AS nb_rows,
    count(DISTINCT nullif(id_mutation, '')) AS nb_mutations,
    coalesce(sum(length(adresse_nom_voie)), 0)::BIGINT AS street_chars
FROM mutations
GROUP BY file_year, file_departement
