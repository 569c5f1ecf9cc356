-- uses: scored_cities
SELECT code_commune, indicator,
    CASE WHEN indicator LIKE 'pct%' THEN 'ages' WHEN indicator LIKE 'nb%' THEN 'amenities' ELSE 'radar' END AS chart,
    coalesce(if(chart = 'radar', floor(100 * figure + 0.500000001), figure), 0) AS indicator_value
FROM (
    SELECT code_commune, COLUMNS('^(pct_|sub_|nb_(sante|commerces|enseignement|supermarche))')::DOUBLE FROM scored_cities
)
UNPIVOT INCLUDE NULLS (figure FOR indicator IN (COLUMNS(* EXCLUDE (code_commune))))
WHERE chart <> 'ages' OR figure > 0
