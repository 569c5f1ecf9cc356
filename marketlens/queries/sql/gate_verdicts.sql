-- uses: gate_results
SELECT table_name,
    (count(*) FILTER (NOT passed AND severity = 'critical'))::INTEGER AS critical_failures,
    (count(*) FILTER (NOT passed AND severity = 'warning'))::INTEGER AS warnings,
    gate_passed
FROM gate_results
GROUP BY table_name, gate_passed
