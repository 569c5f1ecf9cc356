WITH named AS (
    SELECT *, trim(dataset, '/') AS source, nullif(departement, '') AS department,
        least(year, CASE source WHEN 'insee' THEN 2022 WHEN 'filosofi' THEN 2023 WHEN 'bpe' THEN 2024 ELSE year END) AS vintage
    FROM landing_requests
), keyed AS (
    SELECT *, source || '/year=' || vintage || coalesce('/departement=' || department, '') || '/' || CASE source
        WHEN 'dvf' THEN coalesce(department, 'full') || '.csv.gz' WHEN 'insee' THEN 'population.json'
        ELSE source || '.json' END AS object_key
    FROM named
), judged AS (
    SELECT *, CASE
        WHEN force_reload IS NOT TRUE AND bool_or(http_status = 200) OVER (
            PARTITION BY object_key ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) THEN 'skipped'
        WHEN http_status = 200 THEN 'landed' ELSE 'failed' END AS outcome
    FROM keyed
)
SELECT *,
    last_value(CASE WHEN outcome = 'landed' THEN request_id END IGNORE NULLS) OVER turns AS stored_request_id,
    outcome = 'landed' AND lead(CASE WHEN outcome = 'landed' THEN 1 END IGNORE NULLS) OVER turns IS NULL AS stays
FROM judged
WINDOW turns AS (PARTITION BY object_key ORDER BY requested_at, request_id)
