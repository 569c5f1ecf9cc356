WITH records AS (
    SELECT trim(split_part(codes_uic, ';', 1), ' ') AS code_uic,
        nom AS nom_gare,
        lpad(codeinsee, 5, '0') AS code_commune,
        trim(regexp_extract(segment_drg, '^[^;]*'), ' ') AS segment_drg,
        CASE WHEN isfinite(position_geographique.lon) THEN position_geographique.lon END AS longitude,
        CASE WHEN isfinite(position_geographique.lat) THEN position_geographique.lat END AS latitude
    FROM stations
), offers AS (
    SELECT code_uic_complet AS code_uic,
        coalesce(total_voyageurs_2024, total_voyageurs_2023, total_voyageurs_2022) AS frequentation,
        CASE WHEN total_voyageurs_2024 IS NOT NULL THEN 2024 WHEN total_voyageurs_2023 IS NOT NULL THEN 2023
            WHEN total_voyageurs_2022 IS NOT NULL THEN 2022 END AS frequentation_year
    FROM station_traffic
    QUALIFY row_number() OVER (PARTITION BY code_uic ORDER BY frequentation_year DESC, frequentation DESC) = 1
)
SELECT * FROM records LEFT JOIN offers USING (code_uic)
WHERE code_uic <> ''
QUALIFY row_number() OVER (PARTITION BY code_uic ORDER BY nom_gare, code_commune, segment_drg, longitude, latitude) = 1
