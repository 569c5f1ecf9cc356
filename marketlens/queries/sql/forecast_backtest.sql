-- uses: city_metrics_gold
WITH years AS (
    SELECT *, round(prix_m2_median * 100)::HUGEINT AS cents, year = max(year) OVER (PARTITION BY code_commune) AS held_out
    FROM city_metrics_gold
), fits AS (
    SELECT code_commune, arg_max(cents, year) AS naive, count(*) AS n, sum(year) AS sx, sum(cents) AS sy,
        count(*) * sum(year * year) - sum(year) * sum(year) AS run,
        count(*) * sum(year * cents) - sum(year) * sum(cents) AS rise
    FROM years
    WHERE NOT held_out
    GROUP BY code_commune
    HAVING count(*) >= 3
)
SELECT code_commune, year, n::INTEGER AS nb_years, prix_m2_median AS actual_price,
    greatest(0, (sy * run + rise * (n * year - sx) + 50 * n * run) // (100 * n * run))::DOUBLE AS forecast,
    naive::DOUBLE / 100 AS naive_price,
    abs(forecast * 100 - cents) < abs(naive - cents) AS trend_wins
FROM years JOIN fits USING (code_commune)
WHERE held_out
