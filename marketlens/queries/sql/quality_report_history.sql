WITH verdicts AS (
    SELECT report_id, dataset, make_timestamp(epoch_us(checked_at)) AS checked_at,
        coalesce(len([c FOR c IN checks IF c.severity = 'critical' AND c.passed IS NOT TRUE]), 0)::INTEGER
            AS critical_failures,
        coalesce(len([c FOR c IN checks IF c.severity = 'warning' AND c.passed IS NOT TRUE]), 0)::INTEGER AS warnings,
        critical_failures = 0 AS passed
    FROM quality_reports
)
SELECT * EXCLUDE (passes),
    (count(*) FILTER (NOT passed) OVER (PARTITION BY dataset, passes ORDER BY checked_at, report_id))::INTEGER
        AS failing_streak
FROM (
    SELECT *, NOT passed AND lag(passed, 1, false) OVER runs AS regressed, count(*) FILTER (passed) OVER runs AS passes
    FROM verdicts
    WINDOW runs AS (PARTITION BY dataset ORDER BY checked_at, report_id)
)
