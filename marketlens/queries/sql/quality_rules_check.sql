SELECT rule[1] AS rule_name, rule[2] AS rule_type, rule[3] AS severity, rule[5]::BIGINT AS violations,
    CASE WHEN rule_type = 'volume' THEN n::DOUBLE
        ELSE coalesce((2000000 * violations + n) // nullif(2 * n, 0), 0)::DOUBLE / 10000 END AS observed,
    rule[4]::DOUBLE AS threshold,
    if(rule_type = 'volume', observed >= threshold, violations IS NOT NULL AND observed <= threshold) AS passed
FROM (
    SELECT count(*) AS n, unnest([
        ('enough', 'volume', 'critical', 1000, NULL),
        ('filled', 'completeness', 'critical', 1,
            count(*) - least(count(date_mutation), count(valeur_fonciere), count(code_commune))),
        ('years', 'range', 'warning', 0, count(*) - count(*) FILTER (file_year BETWEEN 2021 AND 2024)),
        ('kinds', 'set', 'warning', 50, count(*) FILTER (type_local NOT IN ('Maison', 'Appartement'))),
        ('codes', 'regex', 'critical', 0, count(*) - count(*) FILTER (code_commune SIMILAR TO '2[AB][0-9]{3}|[0-9]{5}')),
        ('twins', 'uniqueness', 'warning', 1, count(*) - count(DISTINCT (id_mutation, id_parcelle, type_local))),
        ('fresh', 'freshness', 'warning', 0, NULL)
    ]) AS rule
    FROM mutations
)
