-- uses: graph_person_links, deciding_answers
SELECT graph_id, catalogue_id, current_id, back_link, redirected,
       CASE WHEN response_id IS NULL THEN 'unresolved'
            WHEN back_link = graph_id THEN 'ok'
            WHEN back_link <> graph_id THEN 'conflict'
            WHEN redirected THEN 'stale_id'
            ELSE 'missing_backlink' END AS status
FROM graph_person_links
LEFT JOIN deciding_answers ON requested_id = catalogue_id
