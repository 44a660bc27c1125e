SELECT nullif(p.graph_id, '') AS graph_id, p.register_id, nullif(n.reg_no, '') AS reg_no,
       n.deleted AS is_deleted
FROM register_items i
JOIN register_persons p USING (item_id)
JOIN register_numbers n USING (item_id)
WHERE i.item_status = 'online'
