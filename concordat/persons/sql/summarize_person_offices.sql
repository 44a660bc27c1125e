-- uses: rank_person_offices
WITH texts AS (
    SELECT catalogue_id, array_to_string(list(description ORDER BY best)[1:2], ', ') AS summary
    FROM (
        SELECT catalogue_id, description, min(office_rank) AS best
        FROM rank_person_offices GROUP BY ALL
    )
    GROUP BY catalogue_id
)
SELECT catalogue_id, max(office_rank)::BIGINT AS offices, summary,
       min(role_group_en) FILTER (office_rank = 1) AS top_group_en,
       coalesce(string_agg(DISTINCT role_group_qid, ',' ORDER BY role_group_qid) FILTER (
           role_group_qid IN ('Q254893', 'Q385344', 'Q648226', 'Q648227', 'Q648228', 'Q648229',
                              'Q648230', 'Q648232', 'Q648233', 'Q648234', 'Q648235', 'Q648236',
                              'Q648239')
       ), '') AS role_groups
FROM rank_person_offices
JOIN office_export USING (office_id, catalogue_id)
JOIN texts USING (catalogue_id)
GROUP BY catalogue_id, summary
