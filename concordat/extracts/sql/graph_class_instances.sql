WITH RECURSIVE above(start, class_qid, depth) USING KEY (start, class_qid) AS (
    SELECT DISTINCT obj, obj, 0 FROM graph_triples WHERE pred = 'P2'
    UNION ALL
    SELECT DISTINCT a.start, t.obj, a.depth + 1
    FROM above a
    JOIN graph_triples t ON t.subj = a.class_qid AND t.pred = 'P3'
    ANTI JOIN recurring.above seen ON seen.start = a.start AND seen.class_qid = t.obj
)
SELECT class_qid, t.subj AS item_qid, min(depth) AS depth
FROM graph_triples t
JOIN above a ON a.start = t.obj AND t.pred = 'P2'
GROUP BY ALL
