SELECT dataset, check_no::INTEGER AS check_no, report_id, make_timestamp(epoch_us(checked_at)) AS checked_at,
    c.name AS check_name, c.severity AS severity, if(c.passed, 'Success', 'Failed') AS status,
    c.observed AS observed, c.threshold AS threshold, c.detail AS detail
FROM (
    SELECT dataset, report_id, checked_at, unnest(checks) AS c, generate_subscripts(checks, 1) AS check_no
    FROM (
        SELECT * FROM quality_reports
        QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY checked_at DESC, report_id DESC) = 1
    )
)
