SELECT lpad(regexp_replace(o.dimensions.geo, '(?s)^.*(COM|ARM)-', ''), 5, '0') AS code_insee, year::INTEGER AS year,
    o.dimensions.facility_dom AS facility_dom,
    o.dimensions.facility_type AS facility_type,
    try_cast(round(o.measures.obs_value_niveau.value) AS BIGINT) AS nb,
    doc_id,
    make_timestamp(epoch_us(ingested_at)) AS ingested_at
FROM (
    SELECT year, ingested_at, doc_id, unnest(observations) AS o, generate_subscripts(observations, 1) AS place
    FROM facility_docs
)
WHERE regexp_full_match(facility_dom, '[A-G]') AND regexp_matches(facility_type, '^[A-G][0-9]')
    AND isfinite(o.measures.obs_value_niveau.value) AND regexp_matches(o.dimensions.geo, '(COM|ARM)-')
QUALIFY row_number() OVER (
    PARTITION BY code_insee, year, facility_dom, facility_type ORDER BY ingested_at DESC, doc_id DESC, place DESC
) = 1
