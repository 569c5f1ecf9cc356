-- uses: resolved_requests
SELECT request_id, source, vintage, object_key, outcome, stored_request_id FROM resolved_requests
