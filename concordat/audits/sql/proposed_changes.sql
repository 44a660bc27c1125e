-- uses: sync_register_catalogue_ids, sync_graph_catalogue_ids
-- uses: sync_register_graph_ids, sync_graph_register_numbers
SELECT 'sync_graph_catalogue_ids' AS job_name, graph_id AS target_id,
       old_id AS removed, new_id AS added
FROM sync_graph_catalogue_ids
UNION
SELECT 'sync_graph_register_numbers', graph_id, old_no, new_no FROM sync_graph_register_numbers
UNION
SELECT 'sync_register_catalogue_ids', register_id, old_id, new_id FROM sync_register_catalogue_ids
UNION
SELECT 'sync_register_graph_ids', register_id, NULL, graph_id
FROM sync_register_graph_ids WHERE status = 'fill'
