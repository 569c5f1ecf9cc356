-- uses: dwelling_rows
WITH loads AS (
    SELECT false AS rerun, * FROM dwelling_rows WHERE ingested_at < TIMESTAMP '2025-01-01'
    QUALIFY count(*) OVER (PARTITION BY id_mutation) = 1 AND plausible
    UNION ALL
    SELECT true, * FROM dwelling_rows WHERE file_year = 2024
    QUALIFY count(*) OVER (PARTITION BY id_mutation) = 1 AND plausible AND year = 2024
)
SELECT year, code_departement,
    count(*) FILTER (rerun = replaced) AS nb_sales,
    fsum(valeur_fonciere) FILTER (rerun = replaced) AS total_value,
    count(*) FILTER (NOT rerun) AS nb_sales_before,
    replaced
FROM (SELECT *, bool_or(rerun) OVER (PARTITION BY year, code_departement) AS replaced FROM loads)
GROUP BY year, code_departement, replaced
