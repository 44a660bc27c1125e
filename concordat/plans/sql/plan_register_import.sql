-- uses: register_live_links
SELECT register_id, min(reg_no) AS reg_no, full_name, life_dates,
       count(DISTINCT i.item_id) AS items, min(i.item_id) AS item_id,
       CASE WHEN count(i.item_id) = 0 THEN 'to_import'
            WHEN count(c.item_id) > 0 THEN 'reviewed' ELSE 'awaiting_review' END AS status
FROM register_live_links
JOIN register_persons USING (register_id)
LEFT JOIN catalogue_links l ON l.link_value = reg_no AND l.authority_id = 200
LEFT JOIN catalogue_items i ON i.item_id = l.item_id
LEFT JOIN catalogue_corpus c ON c.item_id = i.item_id AND c.corpus_id IN ('epc', 'can')
WHERE reg_no IS NOT NULL
GROUP BY register_id, full_name, life_dates
