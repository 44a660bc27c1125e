WITH offices AS (
    SELECT DISTINCT office_id, role_name, role_group FROM office_export WHERE role_group IS NOT NULL
), shares AS (
    SELECT role_name, role_group AS usual_group,
           count(*) / sum(count(*)) OVER (PARTITION BY role_name) AS usual_share
    FROM offices GROUP BY role_name, role_group
)
SELECT * FROM offices JOIN shares USING (role_name)
WHERE usual_share >= 0.8 AND role_group <> usual_group
