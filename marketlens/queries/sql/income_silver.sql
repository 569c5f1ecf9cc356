WITH medians AS (
    SELECT lpad(regexp_replace(o.dimensions.geo, '(?s)^.*(COM|ARM)-', ''), 5, '0') AS code_insee, year,
        o.measures.obs_value_niveau.value AS income
    FROM (
        SELECT year, ingested_at, doc_id, unnest(observations) AS o, generate_subscripts(observations, 1) AS place
        FROM income_docs
    )
    WHERE o.dimensions.filosofi_measure = 'MED_SL' AND o.dimensions.unit_measure = 'EUR_YR' AND isfinite(income)
        AND regexp_matches(o.dimensions.geo, '(COM|ARM)-')
    QUALIFY row_number() OVER (PARTITION BY code_insee, year ORDER BY ingested_at DESC, doc_id DESC, place DESC) = 1
), departments AS (
    SELECT lpad(c.code, 5, '0') AS code_insee, year, min(c.code_departement) AS code_departement
    FROM (SELECT year, unnest(d.communes) AS c FROM income_docs d)
    GROUP BY ALL
)
SELECT code_insee, year::INTEGER AS year, code_departement,
    coalesce(round(try_cast(income::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, income) AS revenu_median
FROM medians LEFT JOIN departments USING (code_insee, year)
