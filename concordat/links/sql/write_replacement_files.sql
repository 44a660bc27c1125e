-- uses: sync_graph_catalogue_ids, sync_graph_register_numbers
WITH changes(property, item, one, other) AS (
    SELECT 'P601', graph_id, old_id, new_id FROM sync_graph_catalogue_ids
    UNION
    SELECT 'P472', graph_id, new_no, old_no FROM sync_graph_register_numbers
)
SELECT DISTINCT property,
       if(regexp_matches(item, '[,"]'), '"' || replace(item, '"', '""') || '"', item)
       || ',"""' || replace(one, '"', '""') || '""","""' || replace(other, '"', '""') || '"""' AS line
FROM changes
WHERE NOT regexp_matches(item || one || other, '[\t\r\n]')
