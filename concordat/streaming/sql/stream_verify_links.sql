-- uses: verify_graph_links, deciding_answers
SELECT graph_id, catalogue_id, response_id, v.current_id, v.back_link, status
FROM verify_graph_links v
JOIN deciding_answers ON requested_id = catalogue_id
