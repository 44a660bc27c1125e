-- uses: graph_number_links, register_all_links
SELECT DISTINCT graph_id, register_id, r.reg_no AS new_no, g.reg_no AS old_no
FROM register_all_links r
JOIN graph_number_links g USING (graph_id)
WHERE is_deleted = 0 AND r.reg_no <> g.reg_no
