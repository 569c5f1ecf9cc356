-- uses: census_cells
SELECT code_insee, year, sex, age AS age_band, population
FROM census_cells
WHERE sex IN ('F', 'M', '_T') AND age IN ('Y_LT15', 'Y15T24', 'Y25T39', 'Y40T54', 'Y55T64', 'Y65T79', 'Y_GE80')
QUALIFY row_number() OVER (PARTITION BY code_insee, year, sex, age ORDER BY ingested_at DESC, doc_id DESC, place DESC) = 1
