-- uses: resolve_office_places, match_institution_roles, catalogue_role_export
-- uses: office_phrases, normalize_dates
WITH roles AS (
    SELECT role_name, role_id, graph_id AS role_qid FROM catalogue_role_export
    QUALIFY count(*) OVER (PARTITION BY role_name) = 1
), undatable AS (
    SELECT office_id FROM office_phrases JOIN normalize_dates USING (phrase)
    WHERE status = 'rejected'
)
SELECT o.*, institution_qid, diocese_qid, role_id, role_qid, inst_role_qid,
       CASE WHEN place_status <> 'ok' THEN place_status
            WHEN role_name IN ('Vikariatsbewerber', 'Kanonikatsbewerber', 'Domherr, Anwärter')
                THEN 'applicant'
            WHEN role_qid IS NULL THEN 'missing_role'
            WHEN graph_id IS NULL THEN 'missing_person'
            WHEN match_status = 'not_found' THEN 'missing_inst_role'
            WHEN match_status = 'ambiguous' THEN 'ambiguous_inst_role'
            WHEN office_id IN (FROM undatable) THEN 'bad_date'
            ELSE 'ready' END AS disposition
FROM (SELECT DISTINCT * FROM office_export) o
JOIN resolve_office_places USING (office_id)
JOIN match_institution_roles USING (office_id)
LEFT JOIN roles USING (role_name)
