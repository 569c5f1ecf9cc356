-- uses: census_cells
WITH cells AS (
    SELECT *,
        sex = '_T' AND age IN ('Y_LT15', 'Y15T24', 'Y25T39', 'Y40T54', 'Y55T64', 'Y65T79', 'Y_GE80') AS is_band,
        sex IN ('F', 'M') AND age = '_T' AS is_sex
    FROM census_cells
    QUALIFY row_number() OVER (PARTITION BY code_insee, year, sex, age ORDER BY ingested_at DESC, doc_id DESC, place DESC) = 1
)
SELECT * FROM (
    SELECT code_insee, year, max(population) FILTER (sex = '_T' AND age = '_T') AS population,
        CASE WHEN count(population) FILTER (is_band) = 7 THEN sum(population) FILTER (is_band) END::BIGINT AS sum_of_ages,
        CASE WHEN count(population) FILTER (is_sex) = 2 THEN sum(population) FILTER (is_sex) END::BIGINT AS sum_of_sexes
    FROM cells
    GROUP BY code_insee, year
)
WHERE abs(sum_of_ages - population) > 4 OR abs(sum_of_sexes - population) > 1
