-- The three example runs: the second changes the prompt for roles, the third the model.
-- uses: create_missing_roles, create_missing_institution_roles, glossary
WITH runs(run_no, label_kind, settings, is_changed) AS (
    VALUES (1, 'role', 'm1 p1', true), (1, 'institution_role', 'm1 p1', true),
           (2, 'role', 'm1 p2', true), (2, 'institution_role', 'm1 p1', false),
           (3, 'role', 'm2 p2', true), (3, 'institution_role', 'm2 p1', true)
), wanted AS (
    SELECT 'role' AS label_kind, label_de FROM create_missing_roles
    UNION
    SELECT 'institution_role', label_de FROM create_missing_institution_roles
)
SELECT run_no, label_kind, label_de,
       coalesce(nullif(glossary_en, ''), label_de || ' ' || settings) AS label_en,
       CASE WHEN glossary_en <> '' THEN 'glossary' WHEN is_changed THEN 'drafted'
            ELSE 'kept' END AS origin
FROM wanted
JOIN runs USING (label_kind)
LEFT JOIN glossary USING (label_de)
