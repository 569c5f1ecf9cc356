-- uses: census_cells
SELECT code_insee, year,
    count(*) AS nb_deliveries,
    arg_min(population, turn) AS first_population,
    arg_max(population, turn) AS last_population,
    count(*) FILTER (changed) AS nb_changes,
    max(ingested_at) FILTER (changed) AS last_changed_at
FROM (
    SELECT *, row_number() OVER deliveries AS turn, population <> lag(population) OVER deliveries AS changed
    FROM census_cells
    WHERE sex = '_T' AND age = '_T' AND population IS NOT NULL
    WINDOW deliveries AS (PARTITION BY code_insee, year ORDER BY ingested_at, doc_id, place)
)
GROUP BY code_insee, year
HAVING min(population) < max(population)
