SELECT pred, obj AS missing_item, count(DISTINCT subj) AS subjects
FROM graph_triples
WHERE pred IN ('P2', 'P3', 'P165', 'P267') AND obj NOT IN (SELECT subj FROM graph_triples)
GROUP BY ALL
