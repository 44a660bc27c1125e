-- uses: create_missing_persons
SELECT catalogue_id, subj AS graph_id, bool_or(pred = 'P601') AS by_catalogue_id,
       bool_or(pred = 'P472') AS by_reg_no, bool_or(pred = 'P76') AS by_library_no
FROM (
    SELECT catalogue_id, unnest(['P601', 'P472', 'P76']) AS pred,
           unnest([catalogue_id, reg_no, library_no]) AS obj
    FROM create_missing_persons
)
JOIN graph_triples USING (pred, obj)
WHERE obj <> ''
GROUP BY ALL
