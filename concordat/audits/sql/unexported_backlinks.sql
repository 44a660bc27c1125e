SELECT DISTINCT item_id, catalogue_id, link_value AS graph_id
FROM person_export p
JOIN catalogue_corpus ON id_public = catalogue_id
JOIN catalogue_links USING (item_id)
WHERE p.graph_id IS NULL AND authority_id = 42 AND link_value <> ''
