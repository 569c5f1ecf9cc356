-- uses: cube_documents
SELECT source || '/year=' || year || '/departement=' || departement AS folder, source, year, departement,
    count(*) AS nb_documents,
    count(cells) AS nb_with_observations,
    coalesce(sum(len(cells)), 0)::BIGINT AS nb_observations,
    coalesce(sum(len([c FOR c IN cells IF isfinite(c.value)])), 0)::BIGINT AS nb_values
FROM cube_documents
GROUP BY source, year, departement
