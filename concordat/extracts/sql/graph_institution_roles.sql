SELECT DISTINCT subj AS inst_role_qid, obj AS label
FROM graph_triples
WHERE pred = 'label' AND lang = 'de'
  AND subj IN (SELECT subj FROM graph_triples WHERE pred = 'P2' AND obj = 'Q257052')
