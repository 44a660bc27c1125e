-- uses: timed_answers
WITH compared AS (
    SELECT *, current_id IS DISTINCT FROM lag(current_id) OVER w
              OR back_link IS DISTINCT FROM lag(back_link) OVER w AS is_change
    FROM timed_answers WHERE usable
    WINDOW w AS (PARTITION BY requested_id ORDER BY fetched_at, response_id)
), numbered AS (
    SELECT *, sum(is_change::INT) OVER w::INT AS version_no
    FROM compared
    WINDOW w AS (PARTITION BY requested_id ORDER BY fetched_at, response_id)
), versions AS (
    SELECT requested_id, version_no, current_id, back_link,
           count(*) AS responses, min(fetched_at) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY requested_id ORDER BY version_no) AS valid_to
FROM versions
