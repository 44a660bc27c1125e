WITH RECURSIVE ends(item_id, status, final_item_id, hops) AS (
    SELECT item_id, 'resolved', item_id, 0 FROM catalogue_items WHERE merged_into_id IS NULL
    UNION ALL
    SELECT DISTINCT merged_into_id, 'dangling', NULL, NULL FROM catalogue_items
    WHERE merged_into_id NOT IN (SELECT item_id FROM catalogue_items)
    UNION ALL
    SELECT i.item_id, status, final_item_id, hops + 1
    FROM catalogue_items i JOIN ends e ON i.merged_into_id = e.item_id
)
SELECT item_id, coalesce(status, 'cycle') AS status, final_item_id, hops
FROM catalogue_items
LEFT JOIN ends USING (item_id)
WHERE merged_into_id IS NOT NULL
