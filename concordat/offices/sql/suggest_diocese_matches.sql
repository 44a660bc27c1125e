-- uses: resolve_office_places, graph_dioceses, one_byte_spellings
WITH wanted AS (
    SELECT diocese, ascii, count(DISTINCT office_id) AS offices
    FROM office_export
    JOIN resolve_office_places USING (office_id)
    JOIN one_byte_spellings ON name = diocese
    WHERE diocese_qid IS NULL GROUP BY ALL
), known AS (
    SELECT diocese_qid, name, ascii
    FROM graph_dioceses JOIN one_byte_spellings ON name IN (label, alias) AND name <> ''
)
SELECT diocese, offices, diocese_qid, name AS matched_name,
       levenshtein(w.ascii, k.ascii)::INT AS distance
FROM wanted w
LEFT JOIN known k ON levenshtein(w.ascii, k.ascii) <= 2
QUALIFY row_number() OVER (PARTITION BY diocese ORDER BY distance, diocese_qid, name) = 1
