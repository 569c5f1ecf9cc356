-- uses: sales_silver
WITH located AS (
    SELECT *, floor(longitude * 10) AS east, floor(latitude * 10) AS north
    FROM sales_silver
    WHERE code_commune IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
),
spots AS (
    SELECT code_commune, east, north, longitude AS lon, latitude AS lat,
        count(*) OVER (PARTITION BY code_commune, east, north) AS nb,
        count(*) OVER (PARTITION BY left(code_commune, 2), floor(east / 10), floor(north / 10)) AS nb_nearby
    FROM located
    QUALIFY row_number() OVER (PARTITION BY code_commune, east, north ORDER BY longitude, latitude) = 1
),
middles AS (
    SELECT code_commune, lon, lat, list_bool_or([
        lon BETWEEN box[1] AND box[2] AND lat BETWEEN box[3] AND box[4]
        FOR box IN [[-6, 10, 41, 52], [-64, -60, 14, 19], [-55, -51, 2, 6], [55, 56, -22, -20], [44, 46, -14, -12]]
    ]) AS in_france
    FROM spots
    QUALIFY row_number() OVER (PARTITION BY code_commune ORDER BY in_france DESC, nb DESC, nb_nearby DESC, east, north) = 1
)
SELECT id_mutation, code_commune, longitude, latitude, distances[1] AS distance_km, distances[2] <= 50 AS swapped
FROM (
    SELECT *, [
        12742 * asin(sqrt(least(1, greatest(0, sin(radians(lat - p[2]) / 2) ^ 2
            + cos(radians(p[2])) * cos(radians(lat)) * sin(radians(lon - p[1]) / 2) ^ 2))))
        FOR p IN [[longitude, latitude], [latitude, longitude]]
    ] AS distances
    FROM located JOIN middles USING (code_commune)
)
WHERE distances[1] > 50
