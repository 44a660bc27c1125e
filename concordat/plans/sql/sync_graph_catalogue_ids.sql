-- uses: graph_person_links, verify_graph_links
SELECT graph_id, g.catalogue_id AS old_id, p.catalogue_id AS new_id, 'export' AS origin
FROM graph_person_links g
JOIN person_export p USING (graph_id)
WHERE g.catalogue_id <> p.catalogue_id
UNION
SELECT graph_id, catalogue_id, current_id, 'redirect'
FROM verify_graph_links
WHERE status = 'stale_id'
