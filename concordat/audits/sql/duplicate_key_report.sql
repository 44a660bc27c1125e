WITH claims(key_name, key_value, owner) AS (
    SELECT pred, obj, subj FROM graph_triples WHERE pred IN ('P601', 'P472', 'P471', 'P76')
    UNION ALL
    SELECT 'register_number', reg_no, item_id FROM register_numbers WHERE deleted = 0
    UNION ALL
    SELECT 'register_catalogue_id', catalogue_id, register_id FROM register_persons WHERE deleted = 0
    UNION ALL
    SELECT 'register_graph_id', graph_id, register_id FROM register_persons WHERE deleted = 0
    UNION ALL
    SELECT 'catalogue_public_id', id_public, item_id FROM catalogue_corpus
    UNION ALL
    SELECT 'catalogue_number', link_value, item_id FROM catalogue_links WHERE authority_id = 200
    UNION ALL
    SELECT 'catalogue_graph_id', link_value, item_id FROM catalogue_links WHERE authority_id = 42
)
SELECT key_name, key_value, count(DISTINCT owner) AS owners, count(owner) AS row_count
FROM claims
WHERE key_value <> ''
GROUP BY ALL
HAVING owners > 1
