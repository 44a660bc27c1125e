-- uses: timed_answers
SELECT * FROM timed_answers WHERE usable
QUALIFY row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, response_id DESC) = 1
