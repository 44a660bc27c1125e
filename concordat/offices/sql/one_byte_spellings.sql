-- Diocese and role names with one byte per character, because DuckDB counts edits in bytes.
-- This holds as long as the names use no more than 127 different characters.
-- uses: graph_dioceses
WITH names AS (
    SELECT unnest([diocese, role_name]) AS name FROM office_export
    UNION
    SELECT unnest([label, alias]) FROM graph_dioceses
    UNION
    SELECT role_name FROM catalogue_roles
), alphabet AS (
    SELECT string_agg(DISTINCT letter, '') AS letters
    FROM (SELECT unnest(string_split(name, '')) AS letter FROM names)
)
SELECT name,
       translate(name, (FROM alphabet), array_to_string([chr(n::INT) FOR n IN range(1, 128)], ''))
           AS ascii
FROM names
