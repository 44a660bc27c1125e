SELECT office_id, 'begin' AS side, date_begin AS phrase, if(date_end IS NULL, 'only', side) AS slot
FROM office_export WHERE date_begin IS NOT NULL
UNION
SELECT office_id, 'end', date_end, if(date_begin IS NULL, 'only', 'end')
FROM office_export WHERE date_end IS NOT NULL
