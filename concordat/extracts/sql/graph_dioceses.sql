WITH RECURSIVE classes(qid) AS (
    SELECT 'Q164535'
    UNION
    SELECT subj FROM graph_triples JOIN classes ON obj = qid AND pred = 'P3'
)
SELECT DISTINCT l.subj AS diocese_qid, l.obj AS label,
       if(a.obj LIKE 'BITECA%' OR a.obj LIKE 'BETA%', '', a.obj) AS alias, i.obj AS diocese_id
FROM graph_triples l
LEFT JOIN graph_triples a ON a.subj = l.subj AND a.pred = 'alias'
LEFT JOIN graph_triples i ON i.subj = l.subj AND i.pred = 'P601'
WHERE l.pred = 'label' AND l.lang IN ('de', 'en')
  AND l.subj IN (SELECT subj FROM graph_triples JOIN classes ON obj = qid AND pred = 'P2')
