-- uses: single_dwelling_sales, stations_gold, station_positions
WITH served AS (
    SELECT code_commune, count(*) AS nb_gares, sum(frequentation)::BIGINT AS frequentation_totale,
        max(frequentation_year) AS frequentation_year, min(segment_drg) AS best_segment_drg
    FROM stations_gold
    WHERE code_commune IS NOT NULL
    GROUP BY code_commune
), centres AS (
    SELECT city, avg(longitude) AS lon, avg(latitude) AS lat, (SELECT sites FROM station_positions) AS sites
    FROM single_dwelling_sales
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND city IS NOT NULL
        AND city NOT IN (SELECT code_commune FROM served)
    GROUP BY city
), measured AS (
    SELECT city, list_min([{
        'km': 12742 * asin(sqrt(least(1, greatest(0, sin(radians(s.lat - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(s.lat)) * sin(radians(s.lon - lon) / 2) ^ 2)))),
        'uic': s.uic, 'name': s.name
    } FOR s IN sites]) AS nearest
    FROM centres
)
SELECT *,
    CASE best_segment_drg WHEN 'A' THEN 'Hub majeur' WHEN 'B' THEN 'Bien desservie' ELSE 'Desservie' END AS desserte_class,
    0::DOUBLE AS distance_gare_km, NULL::VARCHAR AS gare_proche_uic, NULL::VARCHAR AS gare_proche_nom
FROM served
UNION ALL
SELECT city, 0, NULL, NULL, NULL, 'Non desservie', round(reached.km, 2), reached.uic, reached.name
FROM (SELECT city, CASE WHEN nearest.km <= 150 THEN nearest END AS reached FROM measured)
