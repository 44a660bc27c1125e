WITH offices AS (
    SELECT DISTINCT *, CASE role_group_qid WHEN 'Q648236' THEN 0 WHEN 'Q648232' THEN 1
                       WHEN 'Q648226' THEN 2 WHEN 'Q648233' THEN 3 ELSE 4 END AS group_rank
    FROM office_export WHERE catalogue_id IS NOT NULL
)
SELECT office_id, catalogue_id, group_rank,
       row_number() OVER (
           PARTITION BY catalogue_id ORDER BY group_rank, date_sort_key DESC NULLS FIRST, office_id
       )::INT AS office_rank,
       concat_ws(' ', role_name, coalesce(institution, diocese),
                 CASE WHEN date_end IS NULL THEN date_begin
                      WHEN date_begin IS NULL THEN 'bis ' || date_end
                      ELSE date_begin || '-' || date_end END) AS description
FROM offices
