WITH names AS (
    SELECT [
        'id_mutation', 'date_mutation', 'nature_mutation', 'valeur_fonciere', 'adresse_numero', 'adresse_nom_voie',
        'code_commune', 'nom_commune', 'code_departement', 'id_parcelle', 'type_local', 'surface_reelle_bati',
        'nombre_pieces_principales', 'nature_culture', 'surface_terrain', 'longitude', 'latitude'
    ] AS listed
), cells AS (
    SELECT column_name, cell
    FROM (SELECT * EXCLUDE (file_year, file_departement, ingested_at) FROM mutations)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, (SELECT count(*) FROM mutations) AS nb_rows,
    (SELECT count(*) FROM mutations) - count(cell) AS nb_null,
    count(*) FILTER (cell = '') AS nb_empty,
    count(DISTINCT cell) AS nb_distinct,
    min(cell) AS min_value, max(cell) AS max_value, max(length(cell))::INTEGER AS max_length
FROM (SELECT unnest(listed) AS column_name FROM names) LEFT JOIN cells USING (column_name)
GROUP BY column_name
