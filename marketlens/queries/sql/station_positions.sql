-- uses: stations_silver
SELECT list({'uic': code_uic, 'name': nom_gare, 'lon': longitude, 'lat': latitude}) AS sites
FROM stations_silver
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
