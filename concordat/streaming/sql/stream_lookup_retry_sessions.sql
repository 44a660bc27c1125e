-- uses: timed_answers
WITH gaps AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER w AS gap
    FROM timed_answers WINDOW w AS (PARTITION BY requested_id ORDER BY fetched_at)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER w AS session_no
    FROM gaps WINDOW w AS (PARTITION BY requested_id ORDER BY fetched_at)
)
SELECT requested_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS attempts,
       count(*) FILTER (NOT usable) AS failures, bool_or(usable) AS answered
FROM numbered
GROUP BY requested_id, session_no
