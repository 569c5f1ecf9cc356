WITH texts AS (
    SELECT *,
        regexp_extract(valeur_fonciere, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS value_text,
        regexp_extract(surface_reelle_bati, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS surface_text
    FROM mutations
)
SELECT
    nullif(id_mutation, '') AS id_mutation,
    nature_mutation,
    CASE WHEN regexp_full_match(date_mutation, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_mutation >= '0001'
        THEN try_cast(date_mutation AS DATE) END AS date_mutation,
    lpad(nullif(code_commune, ''), 5, '0') AS code_commune,
    nullif(code_departement, '') AS code_departement,
    nullif(nom_commune, '') AS nom_commune,
    nullif(id_parcelle, '') AS id_parcelle,
    adresse_numero,
    adresse_nom_voie,
    type_local,
    try_cast(surface_text AS DOUBLE) AS surface_reelle_bati,
    try_cast(regexp_extract(nombre_pieces_principales, '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS nombre_pieces_principales,
    try_cast(value_text AS DOUBLE) AS valeur_fonciere,
    try_cast(regexp_extract(longitude, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS longitude,
    try_cast(regexp_extract(latitude, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS latitude,
    (try_cast(value_text AS DECIMAL(25, 12)) * 1000000000000)::HUGEINT AS exact_value,
    (try_cast(surface_text AS DECIMAL(25, 12)) * 1000000000000)::HUGEINT AS exact_surface,
    file_year,
    file_departement,
    make_timestamp(epoch_us(ingested_at)) AS ingested_at
FROM texts
