-- uses: price_by_type_gold
SELECT request, row_number() OVER (PARTITION BY request ORDER BY code_commune, type_local) AS row_no,
    count(*) OVER (PARTITION BY request) AS total, (total + size - 1) // size AS pages, * EXCLUDE (request, page, size)
FROM (
    SELECT 1 AS request, 2 AS page, 50 AS size, * FROM price_by_type_gold
    UNION ALL SELECT 2, 1, 50, * FROM price_by_type_gold WHERE code_commune = '75056'
    UNION ALL SELECT 3, 1, 200, * FROM price_by_type_gold WHERE type_local = 'Appartement'
)
QUALIFY (row_no - 1) // size + 1 = page
