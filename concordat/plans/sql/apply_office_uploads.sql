-- uses: create_missing_institutions, create_missing_roles, create_missing_institution_roles
-- uses: create_office_statements, resolve_offices
WITH cells(subj, cell) AS (
    SELECT 'new:institution:' || institution_id,
           unnest([['label', label_de, 'de'], ['P131', project_qid], ['P471', institution_id::TEXT]])
    FROM create_missing_institutions WHERE NOT already_in_graph
    UNION ALL
    SELECT 'new:role:' || role_id,
           unnest([['label', label_de, 'de'], ['P131', project_qid], ['P2', class_qid],
                   ['P3', parent_qid]])
    FROM create_missing_roles
    UNION ALL
    SELECT 'new:office:' || label_de,
           unnest([['label', label_de, 'de'], ['P131', project_qid], ['P2', class_qid],
                   ['P3', role_qid], ['P267', institution_qid], ['P1100', composite_key]])
    FROM create_missing_institution_roles WHERE NOT unfindable
    UNION ALL
    SELECT graph_id, ['P165', inst_role_qid]
    FROM create_office_statements
    JOIN resolve_offices USING (office_id)
    JOIN office_export USING (office_id)
)
SELECT subj, cell[1] AS pred, cell[2] AS obj, cell[3] AS lang FROM cells WHERE cell[2] IS NOT NULL
EXCEPT
SELECT subj, pred, obj, lang FROM graph_triples
