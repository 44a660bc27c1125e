-- uses: parse_lookup_responses
SELECT DISTINCT a.*, r.http_status, r.fetched_at, r.received_at
FROM parse_lookup_responses a
JOIN lookup_responses r USING (response_id)
