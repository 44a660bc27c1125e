-- uses: graph_person_links, sync_graph_catalogue_ids
(FROM graph_person_links EXCEPT SELECT graph_id, old_id FROM sync_graph_catalogue_ids)
UNION
SELECT graph_id, new_id FROM sync_graph_catalogue_ids
