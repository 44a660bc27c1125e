-- uses: sync_register_catalogue_ids, sync_register_graph_ids, backfill_catalogue_links
WITH updates(script, field, value, register_id, reg_no) AS (
    SELECT 'register_catalogue_ids', 'catalogue_id', new_id, register_id, reg_no
    FROM sync_register_catalogue_ids
    UNION
    SELECT 'register_graph_ids', 'graph_id', graph_id, register_id, reg_no
    FROM sync_register_graph_ids WHERE status = 'fill'
), rendered(script, statement) AS (
    SELECT script, 'UPDATE register_persons SET ' || field || ' = '''
           || replace(replace(value, '\', '\\'), '''', '''''')
           || ''' WHERE register_id = ' || register_id || '; -- id: ' || reg_no
    FROM updates
    UNION
    SELECT 'catalogue_backlinks',
           'INSERT INTO catalogue_links (item_id, link_value, authority_id) SELECT item_id, '''
           || replace(replace(graph_id, '\', '\\'), '''', '''''')
           || ''', 42 FROM catalogue_corpus WHERE id_public = '''
           || replace(replace(catalogue_id, '\', '\\'), '''', '''''') || ''';'
    FROM backfill_catalogue_links
)
SELECT * FROM rendered WHERE NOT regexp_matches(statement, '[\t\r\n]')
