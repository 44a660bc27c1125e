-- uses: graph_person_links, register_live_links
WITH exported AS (
    SELECT catalogue_id, list(coalesce(graph_id, '')) AS e FROM person_export GROUP BY ALL
), items AS (
    SELECT catalogue_id, list(graph_id) AS g FROM graph_person_links GROUP BY ALL
), registered AS (
    SELECT catalogue_id, list(coalesce(graph_id, '')) AS r FROM register_persons
    WHERE register_id IN (SELECT register_id FROM register_live_links) GROUP BY ALL
)
SELECT catalogue_id, coalesce(len(g), 0) AS graph_items, coalesce(len(r), 0) AS register_rows,
       len(list_distinct(list_concat(e, g, r, ['']))) - 1 AS graph_ids,
       CASE WHEN graph_items > 1 OR register_rows > 1 OR graph_ids > 1 THEN 'conflict'
            WHEN g IS NULL AND r IS NULL THEN 'catalogue_only'
            WHEN g IS NULL THEN 'not_in_graph'
            WHEN r IS NULL THEN 'not_in_register'
            WHEN list_contains(e || r, '') THEN 'link_missing'
            ELSE 'consistent' END AS status
FROM exported
LEFT JOIN items USING (catalogue_id)
LEFT JOIN registered USING (catalogue_id)
