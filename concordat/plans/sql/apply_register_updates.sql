-- uses: sync_register_catalogue_ids, sync_register_graph_ids
WITH ids AS (
    SELECT register_id, list(DISTINCT new_id) AS c FROM sync_register_catalogue_ids GROUP BY ALL
), items AS (
    SELECT register_id, list(DISTINCT graph_id) AS g
    FROM sync_register_graph_ids WHERE status = 'fill' GROUP BY ALL
)
SELECT register_id,
       if(len(c) = 1, c[1], catalogue_id) AS catalogue_id,
       if(len(g) = 1, g[1], graph_id) AS graph_id,
       coalesce(len(c) = 1 OR len(g) = 1, false) AS changed,
       coalesce(len(c) > 1 OR len(g) > 1, false) AS contested
FROM register_persons
LEFT JOIN ids USING (register_id)
LEFT JOIN items USING (register_id)
