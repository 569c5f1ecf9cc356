-- uses: resolved_requests
SELECT object_key, request_id, size_bytes, sha256, make_timestamp(epoch_us(requested_at)) AS landed_at,
    count(*) OVER (PARTITION BY object_key) AS nb_landed
FROM resolved_requests
WHERE outcome = 'landed'
QUALIFY stays
