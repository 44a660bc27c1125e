SELECT pred, obj, count(*) AS holders,
       list(subj ORDER BY since, subj)[1] AS first_holder,
       list(subj ORDER BY since, subj)[2] AS second_holder,
       list(since ORDER BY since)[2] AS raised_at
FROM (
    SELECT pred, obj, subj, min(edited_at) AS since
    FROM graph_triples WHERE pred IN ('P601', 'P472', 'P471') GROUP BY ALL
)
GROUP BY pred, obj
HAVING holders > 1
