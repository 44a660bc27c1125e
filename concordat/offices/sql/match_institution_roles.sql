-- uses: graph_institution_roles
WITH placed AS (
    SELECT DISTINCT office_id, role_name, institution,
           if(role_name IN ('Archidiakon', 'Koadjutor'), diocese,
              ltrim(regexp_replace(diocese, '^(Bistum|Erzbistum|Patriarchat)', ''), ' ')) AS place,
           if(role_name = 'Fürstbischof' AND place IN ('Passau', 'Straßburg'),
              'Bischof', role_name) AS title
    FROM office_export
), found(office_id, item) AS (
    SELECT office_id, 'Q254893' FROM placed WHERE role_name = 'Kardinal'
    UNION
    SELECT office_id, inst_role_qid
    FROM placed
    JOIN graph_institution_roles
      ON label = replace(role_name, 'Domkanoniker', 'Domherr') || ' ' || institution
    WHERE role_name <> 'Kardinal'
    UNION
    SELECT office_id, inst_role_qid
    FROM placed
    JOIN graph_institution_roles
      ON if(title = 'Erzbischof' AND place = 'Salzburg', inst_role_qid = 'Q172567',
            starts_with(label, title) AND contains(substr(label, length(title) + 1), place))
    WHERE role_name <> 'Kardinal' AND institution IS NULL
)
SELECT office_id, count(item) AS candidates,
       CASE candidates WHEN 0 THEN 'not_found' WHEN 1 THEN 'matched'
            ELSE 'ambiguous' END AS match_status,
       if(candidates = 1, min(item), NULL) AS inst_role_qid
FROM placed
LEFT JOIN found USING (office_id)
GROUP BY office_id
