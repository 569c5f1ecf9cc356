WITH ages AS (
    SELECT table_name, epoch_us(TIMESTAMP '2026-07-01') - epoch_us(instant) AS age, make_timestamp(epoch_us(instant)) AS instant
    FROM (
        SELECT 'mutations' AS table_name, ingested_at AS instant FROM mutations
        UNION ALL SELECT 'population_docs', ingested_at FROM population_docs
        UNION ALL SELECT 'income_docs', ingested_at FROM income_docs
        UNION ALL SELECT 'facility_docs', ingested_at FROM facility_docs
        UNION ALL SELECT 'quality_reports', checked_at FROM quality_reports
    )
)
SELECT table_name, retention_days,
    count(*) FILTER (age <= retention_days * 86400000000) AS nb_kept,
    count(*) FILTER (age > retention_days * 86400000000) AS nb_expired,
    min(instant) FILTER (age <= retention_days * 86400000000) AS oldest_kept
FROM (
    VALUES ('mutations', 730), ('population_docs', 730), ('income_docs', 730), ('facility_docs', 730), ('quality_reports', 180)
) policy(table_name, retention_days)
LEFT JOIN ages USING (table_name)
GROUP BY table_name, retention_days
