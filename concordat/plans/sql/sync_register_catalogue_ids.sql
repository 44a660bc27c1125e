-- uses: catalogue_person_ids, register_primary_ids
SELECT register_id, reg_no, item_id, r.catalogue_id AS old_id, c.catalogue_id AS new_id
FROM catalogue_person_ids c
JOIN register_primary_ids r USING (reg_no)
WHERE reg_no NOT IN ('046-02872-001', '007-00413-001') AND c.catalogue_id <> r.catalogue_id
