SELECT chapter, g.qid AS role_group_qid, group_rank,
       count(DISTINCT office_id) FILTER (o.role_group_qid = g.qid) AS offices,
       count(DISTINCT catalogue_id) FILTER (o.role_group_qid = g.qid) AS holders
FROM office_export o,
     (VALUES ('Q648236', 0), ('Q648232', 1), ('Q648226', 2), ('Q648233', 3)) g(qid, group_rank)
GROUP BY chapter, g.qid, group_rank
