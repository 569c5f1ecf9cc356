-- uses: gate_violations
SELECT *, bool_and(passed OR severity <> 'critical') OVER (PARTITION BY table_name) AS gate_passed
FROM (
    SELECT table_name, rule[1] AS rule_name, rule[2] AS rule_type, rule[3] AS severity, rule[5]::BIGINT AS violations,
        CASE WHEN rule_type = 'volume' THEN n::DOUBLE
            ELSE coalesce((2000000 * violations + n) // nullif(2 * n, 0), 0)::DOUBLE / 10000 END AS observed,
        rule[4]::DOUBLE AS threshold,
        if(rule_type = 'volume', observed >= threshold, observed <= threshold) AS passed
    FROM gate_violations
)
