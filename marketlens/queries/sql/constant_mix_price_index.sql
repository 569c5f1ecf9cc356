-- uses: sales_silver
WITH areas AS (
    SELECT 'department' AS scope, * FROM sales_silver WHERE code_departement IS NOT NULL
    UNION ALL
    SELECT 'country', * REPLACE ('' AS code_departement) FROM sales_silver
),
strata AS MATERIALIZED (
    SELECT scope, code_departement AS area, year, code_commune, type_local, count(*) AS n, quantile_disc(prix_m2, 0.5) AS price
    FROM areas WHERE year IS NOT NULL AND code_commune IS NOT NULL GROUP BY ALL
),
years AS (SELECT area, year, lag(year) OVER (PARTITION BY area ORDER BY year) AS previous FROM strata GROUP BY area, year),
links AS (
    SELECT s.scope, s.area, s.year, previous, sum(s.n)::BIGINT AS nb_transactions, count(b.n) AS nb_strata,
        fsum(b.n * s.price) / fsum(b.n * b.price) AS price_ratio
    FROM strata s JOIN years USING (area, year)
    LEFT JOIN strata b ON b.area = s.area AND b.code_commune = s.code_commune AND b.type_local = s.type_local AND b.year = previous
    GROUP BY ALL
)
SELECT scope, nullif(area, '') AS code_departement, year, nb_transactions, nb_strata, price_ratio,
    CASE WHEN count(price_ratio) OVER so_far = count(previous) OVER so_far
        THEN 100 * product(coalesce(price_ratio, 1)) OVER so_far END AS price_index
FROM links
WINDOW so_far AS (PARTITION BY area ORDER BY year)
