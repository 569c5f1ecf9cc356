-- uses: city_metrics_gold
WITH fits AS (
    SELECT code_commune, max(year) AS last_year, count(*) AS n, sum(year) AS sx, sum(cents) AS sy,
        count(*) * sum(year * year) - sum(year) * sum(year) AS run,
        count(*) * sum(year * cents) - sum(year) * sum(cents) AS rise
    FROM (SELECT *, round(prix_m2_median * 100)::HUGEINT AS cents FROM city_metrics_gold)
    GROUP BY code_commune
    HAVING count(*) >= 3
)
SELECT code_commune, year, 'history' AS kind, prix_m2_median, nb_transactions,
    CASE WHEN year = last_year THEN prix_m2_median END AS forecast
FROM city_metrics_gold LEFT JOIN fits USING (code_commune)
UNION ALL
SELECT code_commune, year, 'forecast', NULL, NULL,
    greatest(0, (sy * run + rise * (n * year - sx) + 50 * n * run) // (100 * n * run))::DOUBLE
FROM (SELECT *, last_year + unnest([1, 2, 3]) AS year FROM fits)
