-- uses: graph_number_links, register_live_links
SELECT reg_no, g.graph_id, register_id, r.graph_id AS register_graph_id,
       CASE WHEN register_id IS NULL THEN 'only_graph'
            WHEN g.graph_id IS NULL THEN 'only_register'
            WHEN r.graph_id IS NULL THEN 'fill'
            WHEN r.graph_id = g.graph_id THEN 'in_sync'
            ELSE 'conflict' END AS status,
       if(status = 'conflict', 'https://graph.example/wiki/Item:' || g.graph_id
                               || ' https://graph.example/wiki/Item:' || r.graph_id,
          NULL) AS review_links
FROM graph_number_links g
FULL JOIN (SELECT DISTINCT * FROM register_live_links) r USING (reg_no)
