SELECT 'population_docs' AS table_name, 'insee' AS source, doc_id, year::INTEGER AS year, departement,
    [{'geo': o.dimensions.geo, 'value': o.measures.obs_value_niveau.value} FOR o IN observations] AS cells
FROM population_docs
UNION ALL
SELECT 'income_docs', 'filosofi', doc_id, year::INTEGER, departement,
    [{'geo': o.dimensions.geo, 'value': o.measures.obs_value_niveau.value} FOR o IN observations]
FROM income_docs
UNION ALL
SELECT 'facility_docs', 'bpe', doc_id, year::INTEGER, departement,
    [{'geo': o.dimensions.geo, 'value': o.measures.obs_value_niveau.value} FOR o IN observations]
FROM facility_docs
