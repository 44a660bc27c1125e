-- uses: resolved_office_rows, translate_labels
SELECT DISTINCT role_name, institution, institution_id, label_de, role_qid, institution_qid,
       'off' || role_id || '_gsn' || institution_id AS composite_key,
       'Q257052' AS class_qid, 'Q153178' AS project_qid,
       contains(role_name, 'Domkanoniker') AS unfindable, label_en
FROM resolved_office_rows
JOIN translate_labels ON label_de = role_name || ' ' || institution
WHERE disposition = 'missing_inst_role' AND institution_id IS NOT NULL
