-- uses: single_dwelling_sales, station_positions
SELECT id_mutation,
    CASE WHEN list_min(distances) <= 150 THEN sites[list_position(distances, list_min(distances))].uic END AS code_uic,
    CASE WHEN list_min(distances) <= 150 THEN list_min(distances) END AS distance_km
FROM (
    SELECT id_mutation, sites, CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL THEN [
        12742 * asin(sqrt(least(1, greatest(0, sin(radians(s.lat - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(s.lat)) * sin(radians(s.lon - longitude) / 2) ^ 2))))
        FOR s IN sites
    ] END AS distances
    FROM (SELECT *, (SELECT list_sort(sites) FROM station_positions) AS sites FROM single_dwelling_sales)
)
