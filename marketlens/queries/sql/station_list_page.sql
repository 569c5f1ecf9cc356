-- uses: stations_gold
WITH located AS (SELECT * FROM stations_gold WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT request, row_number() OVER (PARTITION BY request ORDER BY frequentation DESC NULLS LAST, code_uic) AS row_no,
    count(*) OVER (PARTITION BY request) AS total, (total + size - 1) // size AS pages, * EXCLUDE (request, page, size)
FROM (
    SELECT 1 AS request, 2 AS page, 2000 AS size, * FROM located
    UNION ALL SELECT 2, 1, 200, * FROM located WHERE left(code_commune, 2) = '59'
    UNION ALL SELECT 3, 1, 200, * FROM located WHERE code_commune = '75056'
    UNION ALL SELECT 4, 1, 200, * FROM located WHERE left(code_commune, 2) = '971'
)
QUALIFY (row_no - 1) // size + 1 = page
