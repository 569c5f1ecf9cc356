-- uses: gate_verdicts
SELECT * FROM (
    SELECT 'sales_silver' AS table_name, count(*) AS nb_rows FROM sales_silver
    UNION ALL SELECT 'stations_silver', count(*) FROM stations_silver
    UNION ALL SELECT 'stations_gold', count(*) FROM stations_gold
    UNION ALL SELECT 'commune_transport_gold', count(*) FROM commune_transport_gold
)
LEFT JOIN (SELECT * FROM gate_verdicts WHERE table_name = 'commune_transport_gold') USING (table_name)
