WITH members AS (
    SELECT item_id, id_public, list_position(['epc', 'can', 'dreg-can'], corpus_id) AS place
    FROM catalogue_corpus
    WHERE corpus_id IN ('epc', 'can', 'dreg-can')
), preferred AS (
    SELECT item_id, id_public FROM members WHERE id_public IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY item_id)
)
SELECT DISTINCT i.item_id, nullif(id_public, '') AS catalogue_id, nullif(link_value, '') AS reg_no
FROM catalogue_items i
JOIN catalogue_links l ON l.item_id = i.item_id AND l.authority_id = 200
LEFT JOIN preferred p ON p.item_id = i.item_id
WHERE i.is_online = 1 AND len(i.name_role_ids) > 0 AND i.item_id IN (SELECT item_id FROM members)
