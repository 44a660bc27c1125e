WITH orphans(origin, missing_key) AS (
    SELECT 'office_export', catalogue_id
    FROM office_export ANTI JOIN person_export USING (catalogue_id)
    UNION ALL
    SELECT 'register_persons', item_id FROM register_persons ANTI JOIN register_items USING (item_id)
    UNION ALL
    SELECT 'register_numbers', item_id FROM register_numbers ANTI JOIN register_items USING (item_id)
    UNION ALL
    SELECT 'catalogue_corpus', item_id FROM catalogue_corpus ANTI JOIN catalogue_items USING (item_id)
    UNION ALL
    SELECT 'catalogue_links', item_id
    FROM catalogue_links
    ANTI JOIN catalogue_items USING (item_id)
    ANTI JOIN catalogue_roles ON role_id = item_id
)
SELECT origin, missing_key, count(*) AS row_count FROM orphans GROUP BY ALL
