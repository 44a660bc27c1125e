-- uses: graph_institutions, graph_dioceses
WITH hits AS (
    SELECT DISTINCT office_id, role_name, role_group,
           (SELECT min(institution_qid) FROM graph_institutions i
            WHERE i.institution_id = o.institution_id AND NOT is_shared) AS institution_qid,
           (SELECT min(diocese_qid) FROM graph_dioceses d WHERE d.diocese_id = o.diocese_id) AS by_id,
           (SELECT min(diocese_qid) FROM graph_dioceses d WHERE d.label = o.diocese) AS by_label,
           (SELECT min(diocese_qid) FROM graph_dioceses d WHERE d.alias = o.diocese) AS by_alias,
           role_group IN ('Oberstes Leitungsamt Diözese', 'Leitungsamt Diözese',
                          'Bischöfliches Hilfspersonal') AS is_diocesan
    FROM office_export o
)
SELECT office_id, institution_qid, coalesce(by_id, by_label, by_alias) AS diocese_qid,
       CASE WHEN by_id IS NOT NULL THEN 'id' WHEN by_label IS NOT NULL THEN 'label'
            WHEN by_alias IS NOT NULL THEN 'alias' END AS diocese_tier,
       CASE WHEN institution_qid IS NULL AND NOT is_diocesan
                 AND role_group NOT IN ('Kurienamt', 'Papst', 'Kardinal') THEN 'missing_institution'
            WHEN diocese_qid IS NULL AND is_diocesan
                 AND role_name <> 'Erzbischöflicher Prokurator' THEN 'missing_diocese'
            ELSE 'ok' END AS place_status
FROM hits
