SELECT code_insee, c.nom AS nom_commune, c.code_departement AS code_departement, c.code_region AS code_region,
    CASE WHEN regexp_matches(code_insee, '^(751|6938|132)') THEN 'ARM' ELSE 'COM' END AS geo_kind,
    code_insee IN (SELECT lpad(code, 5, '0') FROM communes) AS in_official_list
FROM (SELECT c, lpad(c.code, 5, '0') AS code_insee FROM (SELECT unnest(d.communes) AS c FROM population_docs d))
WHERE code_insee IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY c.nom, c.code_departement, c.code_region) = 1
