-- uses: verify_graph_links, timed_answers
SELECT catalogue_id, count(response_id) AS attempts, max(fetched_at) AS last_fetched_at,
       last(http_status ORDER BY fetched_at, response_id) AS last_status,
       (row_number() OVER (ORDER BY catalogue_id) + 2999) // 3000 AS batch_no
FROM (SELECT DISTINCT catalogue_id FROM verify_graph_links WHERE status = 'unresolved')
LEFT JOIN timed_answers ON requested_id = catalogue_id
GROUP BY catalogue_id
