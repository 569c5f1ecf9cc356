-- uses: yearly_markets
SELECT code_insee AS code_arrondissement, year, name AS nom_arrondissement, city AS code_commune_parent,
    CASE city WHEN '75056' THEN 'Paris' WHEN '69123' THEN 'Lyon' ELSE 'Marseille' END AS nom_commune_parent,
    * EXCLUDE (level, city, code_insee, year, name)
FROM yearly_markets
WHERE level = 'district'
