-- uses: resolve_merge_chains, graph_person_links
WITH holders(holder_kind, holder_id, old_id) AS (
    SELECT 'graph', * FROM graph_person_links
    UNION ALL
    SELECT 'register', register_id, catalogue_id FROM register_persons WHERE deleted = 0
), survivors AS (
    SELECT item_id AS final_item_id,
           first(id_public ORDER BY list_position(['epc', 'can', 'dreg-can'], corpus_id), id_public)
               AS new_id
    FROM catalogue_corpus
    WHERE corpus_id IN ('epc', 'can', 'dreg-can') AND id_public IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT holder_kind, holder_id, old_id, final_item_id, new_id
FROM holders
JOIN catalogue_corpus ON id_public = old_id AND old_id <> ''
JOIN resolve_merge_chains USING (item_id)
LEFT JOIN survivors USING (final_item_id)
WHERE status = 'resolved' AND new_id IS DISTINCT FROM old_id
