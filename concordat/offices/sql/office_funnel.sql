-- uses: resolved_office_rows
WITH stages AS (
    SELECT ordinality::INT AS stage_no, disposition
    FROM unnest(['missing_institution', 'missing_diocese', 'applicant', 'missing_role',
                 'missing_person', 'missing_inst_role', 'ambiguous_inst_role', 'bad_date', 'ready'])
         WITH ORDINALITY AS gates(disposition, ordinality)
), stops AS (
    SELECT chapter, stage_no FROM resolved_office_rows JOIN stages USING (disposition)
), scopes AS (
    SELECT false AS is_total, chapter FROM office_export UNION SELECT true, NULL
)
SELECT is_total, c.chapter, s.stage_no, disposition,
       count(*) FILTER (o.stage_no = s.stage_no) AS offices,
       count(*) FILTER (o.stage_no >= s.stage_no) AS reached
FROM scopes c
JOIN stages s ON true
LEFT JOIN stops o ON is_total OR o.chapter IS NOT DISTINCT FROM c.chapter
GROUP BY ALL
