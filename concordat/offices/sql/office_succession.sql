-- uses: match_institution_roles, normalize_dates
WITH terms AS (
    SELECT DISTINCT office_id, inst_role_qid, b.date_year AS begin_year, e.date_year AS end_year
    FROM office_export
    JOIN match_institution_roles USING (office_id)
    JOIN normalize_dates b ON b.phrase = date_begin
    JOIN normalize_dates e ON e.phrase = date_end
    WHERE role_group_qid IN ('Q648236', 'Q648232', 'Q648233') AND match_status = 'matched'
      AND b.date_year <= e.date_year
)
SELECT *, row_number() OVER w AS seq_no, lag(office_id) OVER w AS previous_office_id,
       begin_year - lag(end_year) OVER w AS gap_years,
       (SELECT count(*) FROM terms r
        WHERE r.inst_role_qid = t.inst_role_qid AND r.office_id <> t.office_id
          AND r.begin_year < t.end_year AND r.end_year > t.begin_year) AS rival_terms
FROM terms t
WINDOW w AS (PARTITION BY inst_role_qid ORDER BY begin_year, end_year, office_id)
