-- uses: resolved_office_rows, graph_institution_roles
WITH wanted AS (
    SELECT graph_id, inst_role_qid, count(*) AS n
    FROM resolved_office_rows WHERE disposition = 'ready' GROUP BY ALL
), existing AS (
    SELECT DISTINCT subj AS graph_id, obj AS inst_role_qid, true AS stated
    FROM graph_triples WHERE pred = 'P165'
)
SELECT graph_id, inst_role_qid,
       CASE WHEN n IS NULL THEN 'only_graph' WHEN stated THEN 'present' ELSE 'new' END AS status,
       coalesce(n, 0) AS offices
FROM wanted
FULL JOIN existing USING (graph_id, inst_role_qid)
WHERE n IS NOT NULL OR inst_role_qid IN (SELECT inst_role_qid FROM graph_institution_roles)
