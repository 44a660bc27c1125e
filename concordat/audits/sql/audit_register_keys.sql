-- uses: catalogue_person_ids, register_primary_ids
SELECT 'catalogue_null_number' AS check_name, item_id AS row_id, catalogue_id, reg_no
FROM catalogue_person_ids WHERE reg_no IS NULL
UNION ALL
SELECT 'catalogue_repeated_number', * FROM catalogue_person_ids
WHERE coalesce(reg_no, '') NOT IN ('046-02872-001', '007-00413-001')
QUALIFY count(*) OVER (PARTITION BY reg_no) > 1
UNION ALL
SELECT 'catalogue_repeated_id', * FROM catalogue_person_ids
QUALIFY count(*) OVER (PARTITION BY catalogue_id) > 1
UNION ALL
SELECT 'register_null_number', register_id, catalogue_id, reg_no
FROM register_primary_ids WHERE reg_no IS NULL
