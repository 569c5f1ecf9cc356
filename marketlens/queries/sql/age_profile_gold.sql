-- uses: age_sex_silver
SELECT code_insee AS code_commune, year, total::BIGINT AS population_total,
    (sign(young) * ((20000 * abs(young) + total) // (2 * total)))::DOUBLE / 100 AS pct_moins25,
    (sign(working) * ((20000 * abs(working) + total) // (2 * total)))::DOUBLE / 100 AS pct_25_64,
    (sign(elderly) * ((20000 * abs(elderly) + total) // (2 * total)))::DOUBLE / 100 AS pct_65plus,
    (sign(women) * ((20000 * abs(women) + total) // (2 * total)))::DOUBLE / 100 AS part_femmes
FROM (
    SELECT code_insee, year,
        sum(population) FILTER (sex = '_T') AS total,
        coalesce(sum(population) FILTER (sex = '_T' AND age_band IN ('Y_LT15', 'Y15T24')), 0) AS young,
        coalesce(sum(population) FILTER (sex = '_T' AND age_band IN ('Y25T39', 'Y40T54', 'Y55T64')), 0) AS working,
        coalesce(sum(population) FILTER (sex = '_T' AND age_band IN ('Y65T79', 'Y_GE80')), 0) AS elderly,
        coalesce(sum(population) FILTER (sex = 'F'), 0) AS women
    FROM age_sex_silver
    WHERE NOT regexp_matches(code_insee, '^(751|6938|132)')
    GROUP BY code_insee, year
)
WHERE total > 0
