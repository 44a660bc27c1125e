-- uses: catalogue_role_export, one_byte_spellings
WITH wanted AS (
    SELECT role_name, ascii, count(DISTINCT office_id) AS offices
    FROM office_export
    ANTI JOIN catalogue_role_export USING (role_name)
    JOIN one_byte_spellings ON name = role_name
    GROUP BY ALL
), known AS (
    SELECT role_id, name AS matched_name, ascii
    FROM catalogue_role_export JOIN one_byte_spellings ON name = role_name
)
SELECT role_name, offices, role_id, matched_name, levenshtein(w.ascii, k.ascii)::INT AS distance
FROM wanted w
LEFT JOIN known k ON levenshtein(w.ascii, k.ascii) <= 2
QUALIFY row_number() OVER (PARTITION BY role_name ORDER BY distance, role_id, matched_name) = 1
