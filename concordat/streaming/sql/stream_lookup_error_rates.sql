-- uses: timed_answers
SELECT to_timestamp(epoch_us(fetched_at) // 300000000 * 300) AS window_start,
       count(*) AS responses, count(*) FILTER (NOT usable) AS failures,
       count(*) FILTER (http_status IN (500, 503)) AS server_errors,
       failures / responses AS failure_rate
FROM timed_answers
WHERE epoch_us(received_at) - epoch_us(fetched_at) <= 3600000000
GROUP BY window_start
