-- uses: resolved_office_rows
SELECT office_id, institution_qid, diocese_qid, role_id, role_qid, inst_role_qid, disposition
FROM resolved_office_rows
