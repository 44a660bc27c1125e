SELECT DISTINCT subj AS graph_id, obj AS catalogue_id
FROM graph_triples
WHERE pred = 'P601' AND subj IN (SELECT subj FROM graph_triples WHERE pred = 'P2' AND obj = 'Q7')
