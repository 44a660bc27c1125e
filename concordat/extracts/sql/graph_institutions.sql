SELECT *, count(*) OVER (PARTITION BY institution_id) > 1 AS is_shared
FROM (
    SELECT DISTINCT subj AS institution_qid, try_cast(obj AS BIGINT) AS institution_id
    FROM graph_triples
    WHERE pred = 'P471' AND regexp_full_match(obj, '[0-9]+')
)
WHERE institution_id <= 4294967295
