-- uses: resolved_requests
SELECT source, vintage, count(*) AS nb_requested,
    count(*) FILTER (outcome = 'landed') AS nb_landed,
    count(*) FILTER (outcome = 'skipped') AS nb_skipped,
    count(*) FILTER (outcome = 'failed') AS nb_failed,
    count(DISTINCT object_key) AS nb_objects,
    count(DISTINCT object_key) - count(*) FILTER (stays) AS nb_missing,
    coalesce(sum(size_bytes) FILTER (stays), 0)::BIGINT AS stored_bytes
FROM resolved_requests
GROUP BY source, vintage
