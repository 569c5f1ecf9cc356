SELECT lpad(regexp_replace(o.dimensions.geo, '(?s)^.*(COM|ARM)-', ''), 5, '0') AS code_insee, year::INTEGER AS year,
    o.dimensions.sex AS sex,
    o.dimensions.age AS age,
    try_cast(round(o.measures.obs_value_niveau.value) AS BIGINT) AS population,
    make_timestamp(epoch_us(ingested_at)) AS ingested_at, doc_id, place
FROM (
    SELECT year, ingested_at, doc_id, unnest(observations) AS o, generate_subscripts(observations, 1) AS place
    FROM population_docs
)
WHERE regexp_matches(o.dimensions.geo, '(COM|ARM)-')
