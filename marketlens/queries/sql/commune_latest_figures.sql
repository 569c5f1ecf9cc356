-- uses: population_silver, income_silver
SELECT code_insee, nom_commune, region_name AS region, population, p.year AS insee_ref_year,
    CASE WHEN population < 2000 THEN 'Village' WHEN population < 5000 THEN 'Bourg'
        WHEN population < 20000 THEN 'Petite ville' WHEN population < 100000 THEN 'Ville moyenne'
        WHEN population >= 100000 THEN 'Grande ville' END AS type_commune,
    revenu_median, i.year AS revenu_ref_year
FROM (SELECT * FROM population_silver QUALIFY year = max(year) OVER (PARTITION BY code_insee)) p
LEFT JOIN region_labels USING (code_region)
FULL JOIN (SELECT * FROM income_silver QUALIFY year = max(year) OVER (PARTITION BY code_insee)) i USING (code_insee)
