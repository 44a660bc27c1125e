-- uses: download_bindings, parse_graph_downloads
WITH meanings(query_name, pred, class_qid) AS (
    VALUES ('person_links', 'P2', 'Q7'), ('person_links', 'P601', NULL),
           ('number_links', 'P472', NULL), ('institutions', 'P471', NULL),
           ('dioceses', 'P2', 'Q164535'), ('dioceses', 'P601', NULL),
           ('dioceses', 'label', NULL), ('dioceses', 'alias', NULL),
           ('institution_roles', 'P2', 'Q257052'), ('institution_roles', 'label', NULL)
)
SELECT graph_id AS subj, pred,
       CASE pred WHEN 'P2' THEN class_qid WHEN 'P601' THEN catalogue_id WHEN 'label' THEN label
            WHEN 'alias' THEN alias ELSE number_text END AS obj,
       CASE pred WHEN 'label' THEN coalesce(b ->> '$.label."xml:lang"', 'de')
            WHEN 'alias' THEN b ->> '$.alternative."xml:lang"' END AS lang,
       min(saved_at) AS edited_at
FROM parse_graph_downloads
JOIN graph_downloads USING (download_id, query_name)
JOIN download_bindings USING (download_id, query_name)
JOIN meanings USING (query_name)
WHERE n = binding_no AND subj IS NOT NULL AND obj IS NOT NULL
GROUP BY ALL
