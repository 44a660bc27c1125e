-- uses: sync_graph_catalogue_ids, sync_graph_register_numbers
WITH changes(subj, pred, removed, added) AS (
    SELECT graph_id, 'P601', old_id, new_id FROM sync_graph_catalogue_ids
    UNION
    SELECT graph_id, 'P472', old_no, new_no FROM sync_graph_register_numbers
), original AS (
    SELECT subj, pred, obj FROM graph_triples WHERE pred IN ('P601', 'P472')
), merged AS (
    (FROM original EXCEPT SELECT subj, pred, removed FROM changes)
    UNION
    SELECT subj, pred, added FROM changes
)
SELECT *, false AS is_new FROM (FROM merged INTERSECT FROM original)
UNION ALL
SELECT *, true FROM (FROM merged EXCEPT FROM original)
