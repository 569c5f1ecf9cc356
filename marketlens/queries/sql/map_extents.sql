-- uses: latest_cities
WITH scopes AS (
    SELECT 'department' AS scope, code_departement, longitude, latitude FROM latest_cities WHERE code_departement IS NOT NULL
    UNION ALL SELECT 'country', NULL, longitude, latitude FROM latest_cities
    UNION ALL SELECT 'country', NULL, NULL, NULL
), points AS (
    SELECT *, coalesce(latitude BETWEEN 41 AND 51.5 AND longitude BETWEEN -5.5 AND 9.8, false) AS inside,
        bool_or(inside) OVER (PARTITION BY scope, code_departement) AS mainland,
        longitude IS NOT NULL AND latitude IS NOT NULL AND inside = mainland AS framed
    FROM scopes
)
SELECT scope, code_departement, mainland, count(*) FILTER (framed) AS nb_points,
    min(latitude) FILTER (framed) AS min_latitude, max(latitude) FILTER (framed) AS max_latitude,
    min(longitude) FILTER (framed) AS min_longitude, max(longitude) FILTER (framed) AS max_longitude
FROM points
GROUP BY scope, code_departement, mainland
