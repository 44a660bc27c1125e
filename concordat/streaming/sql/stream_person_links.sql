SELECT subj AS graph_id, l.obj AS catalogue_id, min(l.edited_at) AS linked_at,
       min(h.edited_at) AS human_at, greatest(linked_at, human_at) AS known_at
FROM graph_triples l
JOIN graph_triples h USING (subj)
WHERE l.pred = 'P601' AND h.pred = 'P2' AND h.obj = 'Q7'
GROUP BY subj, l.obj
