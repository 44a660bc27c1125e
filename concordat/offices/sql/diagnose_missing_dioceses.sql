-- uses: resolve_office_places
WITH RECURSIVE classes(qid) AS (
    SELECT 'Q164535'
    UNION
    SELECT subj FROM graph_triples JOIN classes ON obj = qid AND pred = 'P3'
), placed AS (
    SELECT * FROM office_export JOIN resolve_office_places USING (office_id)
), missing AS (
    SELECT diocese_id, diocese, count(DISTINCT office_id) AS offices
    FROM placed
    WHERE place_status = 'missing_diocese'
    GROUP BY ALL
), items AS (
    SELECT diocese_id, diocese, offices, min(t.subj) AS any_item, min(d.subj) AS diocese_item
    FROM missing
    LEFT JOIN graph_triples t
           ON pred = 'P601' AND obj = diocese_id OR pred IN ('label', 'alias') AND obj = diocese
    LEFT JOIN (SELECT subj FROM graph_triples JOIN classes ON obj = qid AND pred = 'P2') d
           ON d.subj = t.subj
    GROUP BY ALL
)
SELECT diocese_id, diocese, offices,
       CASE WHEN diocese_id IS NULL AND diocese IS NULL THEN 'not_in_catalogue'
            WHEN diocese_item IS NOT NULL THEN 'label_missing'
            WHEN any_item IS NOT NULL THEN 'class_missing'
            WHEN namesake IS NOT NULL THEN 'alias_missing'
            ELSE 'not_in_graph' END AS cause,
       coalesce(diocese_item, any_item, namesake) AS repair_qid
FROM items
LEFT JOIN (SELECT diocese, min(diocese_qid) AS namesake FROM placed GROUP BY ALL) USING (diocese)
