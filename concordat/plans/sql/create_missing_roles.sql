-- uses: resolved_office_rows, translate_labels
SELECT DISTINCT label_de, role_id, role_group_qid AS parent_qid,
       'Q37073' AS class_qid, 'Q153178' AS project_qid, label_en
FROM resolved_office_rows
JOIN translate_labels ON label_de = role_name
WHERE disposition = 'missing_role' AND role_id IS NOT NULL AND role_group_qid IS NOT NULL
