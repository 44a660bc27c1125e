-- uses: apply_catalogue_backlinks
WITH gaps(table_name, record_id, id_public) AS (
    SELECT 'person_export', catalogue_id, catalogue_id FROM person_export WHERE graph_id IS NULL
    UNION
    SELECT 'office_export', office_id::TEXT, catalogue_id FROM office_export WHERE graph_id IS NULL
)
SELECT table_name, record_id, min(link_value) AS graph_id,
       count(DISTINCT link_value) > 1 AS contested
FROM gaps
JOIN catalogue_corpus USING (id_public)
JOIN apply_catalogue_backlinks USING (item_id)
WHERE link_value <> ''
GROUP BY ALL
