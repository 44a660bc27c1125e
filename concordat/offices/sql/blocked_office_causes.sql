-- uses: resolved_office_rows
SELECT *, rank() OVER (PARTITION BY disposition ORDER BY offices DESC) AS cause_rank,
       offices / sum(offices) OVER (PARTITION BY disposition) AS office_share
FROM (
    SELECT disposition,
           CASE disposition WHEN 'missing_institution' THEN institution_id::VARCHAR
                WHEN 'missing_diocese' THEN diocese WHEN 'missing_role' THEN role_name
                ELSE catalogue_id END AS cause,
           count(*) AS offices, count(DISTINCT catalogue_id) AS holders
    FROM resolved_office_rows
    WHERE disposition IN ('missing_institution', 'missing_diocese', 'missing_role', 'missing_person')
    GROUP BY ALL
)
