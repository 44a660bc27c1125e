SELECT p.catalogue_id, p.register_id, n.number_id, nullif(n.reg_no, '') AS reg_no
FROM register_items i
JOIN register_persons p USING (item_id)
JOIN register_numbers n USING (item_id)
WHERE i.item_status = 'online' AND i.deleted = 0 AND p.deleted = 0 AND n.deleted = 0
  AND p.catalogue_id <> ''
QUALIFY row_number() OVER (PARTITION BY p.catalogue_id ORDER BY n.number_id, p.register_id) = 1
