-- uses: graph_person_links
SELECT 'item_with_several_ids' AS check_name, * FROM graph_person_links
QUALIFY count(*) OVER (PARTITION BY graph_id) > 1
UNION
SELECT 'id_on_several_items', * FROM graph_person_links
QUALIFY count(*) OVER (PARTITION BY catalogue_id) > 1
UNION
SELECT 'export_repeated_id', graph_id, catalogue_id FROM person_export
QUALIFY count(*) OVER (PARTITION BY catalogue_id) > 1
UNION
SELECT 'id_not_in_graph', graph_id, catalogue_id FROM person_export
WHERE graph_id IS NOT NULL AND catalogue_id NOT IN (SELECT catalogue_id FROM graph_person_links)
