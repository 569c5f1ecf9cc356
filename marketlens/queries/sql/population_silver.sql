-- uses: census_cells
SELECT code_insee, year, nom AS nom_commune, code_departement, code_region, population
FROM (
    SELECT * FROM census_cells WHERE sex = '_T' AND age = '_T'
    QUALIFY row_number() OVER (PARTITION BY code_insee, year ORDER BY ingested_at DESC, doc_id DESC, place DESC) = 1
)
JOIN (
    SELECT lpad(code, 5, '0') AS code_insee, * FROM communes
    QUALIFY row_number() OVER (PARTITION BY lpad(code, 5, '0') ORDER BY nom, code_departement, code_region) = 1
) USING (code_insee)
