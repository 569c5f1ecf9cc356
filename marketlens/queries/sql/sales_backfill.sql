-- uses: dwelling_rows
SELECT year, code_departement, count(*) AS nb_sales, count(DISTINCT file_year) AS nb_source_years,
    fsum(valeur_fonciere) AS total_value
FROM (SELECT * FROM dwelling_rows QUALIFY count(*) OVER (PARTITION BY file_year, id_mutation) = 1 AND plausible)
GROUP BY year, code_departement
