SELECT DISTINCT office_id, min(office_id) OVER same AS first_office_id, catalogue_id, role_name
FROM office_export
WHERE catalogue_id IS NOT NULL
WINDOW same AS (PARTITION BY catalogue_id, role_name, institution, institution_id,
                             if(institution IS NULL, diocese, NULL), date_begin, date_end)
QUALIFY office_id > first_office_id
