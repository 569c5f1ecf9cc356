-- uses: latest_districts
SELECT code_arrondissement, (row_number() OVER (ORDER BY affordability_rank, code_arrondissement))::INTEGER AS row_no,
    regexp_replace(nom_arrondissement, '(?i)[\s\p{Z}]*arrondissement$', '') AS short_name,
    prix_m2_median, surface_median, revenu_median, population, nb_transactions, affordability_years, m2_par_an,
    affordability_rank
FROM (
    SELECT *, CASE affordability_class WHEN 'Très abordable' THEN 0 WHEN 'Abordable' THEN 1 WHEN 'Tendu' THEN 2
        WHEN 'Très tendu' THEN 3 END AS affordability_rank
    FROM latest_districts
)
