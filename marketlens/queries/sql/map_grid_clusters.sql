-- uses: latest_cities
SELECT zoom,
    floor(256 * 2 ^ zoom * (longitude + 180) / 360 / 64)::BIGINT AS cell_x,
    floor(256 * 2 ^ zoom * (0.5 - ln(tan(pi() / 4 + phi / 2)) / (2 * pi())) / 64)::BIGINT AS cell_y,
    code = '75056' AS selected,
    count(*) AS nb_cities, favg(longitude) AS longitude, favg(latitude) AS latitude,
    CASE WHEN count(*) = 1 THEN min(code) END AS code_commune,
    CASE WHEN count(*) > 1 THEN 14 + least(20, 3 * log2(count(*))) END AS radius
FROM (
    SELECT code_commune AS code, longitude, latitude, unnest([5, 8, 11]) AS zoom,
        radians(least(85.0511287798, greatest(-85.0511287798, latitude))) AS phi
    FROM latest_cities
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
)
GROUP BY 1, 2, 3, 4
