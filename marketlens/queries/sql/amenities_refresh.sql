-- uses: gate_verdicts
SELECT * FROM (
    SELECT 'facilities_silver' AS table_name, count(*) AS nb_rows FROM facilities_silver
    UNION ALL SELECT 'commune_services_gold', count(*) FROM commune_services_gold
)
LEFT JOIN gate_verdicts USING (table_name)
