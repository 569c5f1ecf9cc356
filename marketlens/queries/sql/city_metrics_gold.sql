-- uses: yearly_markets
SELECT code_insee AS code_commune, year, name AS nom_commune, * EXCLUDE (level, city, code_insee, year, name)
FROM yearly_markets
WHERE level = 'city'
