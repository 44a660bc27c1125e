-- uses: resolved_office_rows, graph_institutions, catalogue_role_export
SELECT 'repeated_institution' AS check_name, institution_qid AS entity
FROM graph_institutions WHERE is_shared
UNION
SELECT 'unexpected_diocese_role', office_id::VARCHAR FROM resolved_office_rows
WHERE disposition = 'missing_diocese'
  AND role_name NOT IN ('Archipresbyter', 'Propst und Archidiakon')
UNION
SELECT 'no_role_group', office_id::VARCHAR FROM office_export WHERE role_group IS NULL
UNION
SELECT 'no_institution_id', office_id::VARCHAR FROM resolved_office_rows
WHERE disposition = 'missing_institution' AND institution_id IS NULL
UNION
SELECT 'no_diocese_id', office_id::VARCHAR FROM resolved_office_rows
WHERE disposition = 'missing_diocese' AND diocese_id IS NULL
UNION
SELECT 'repeated_role_name', role_id::VARCHAR FROM catalogue_role_export
QUALIFY count(*) OVER (PARTITION BY role_name) > 1
UNION
SELECT 'unknown_role', office_id::VARCHAR
FROM resolved_office_rows ANTI JOIN catalogue_role_export USING (role_name)
WHERE disposition NOT IN ('missing_institution', 'missing_diocese') AND role_name IS NOT NULL
UNION
SELECT 'unlinked_person', catalogue_id FROM resolved_office_rows
WHERE disposition = 'missing_person'
UNION
SELECT disposition, office_id::VARCHAR FROM resolved_office_rows
WHERE disposition = 'ambiguous_inst_role'
