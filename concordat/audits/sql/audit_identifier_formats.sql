WITH formats(kind, pattern) AS (
    VALUES ('id', 'CAT-Pers-[A-Z]+-\d{5,}-\d{3}'), ('number', '\d{3}-\d{5}-\d{3}'), ('item', 'Q\d+')
), typed(origin, bad_value, kind) AS (
    SELECT 'register_persons.catalogue_id', catalogue_id, 'id' FROM register_persons
    UNION ALL
    SELECT 'register_persons.graph_id', graph_id, 'item' FROM register_persons
    UNION ALL
    SELECT 'register_numbers.reg_no', reg_no, 'number' FROM register_numbers
    UNION ALL
    SELECT 'catalogue_corpus.id_public', id_public, 'id' FROM catalogue_corpus
    UNION ALL
    SELECT pred, obj, CASE pred WHEN 'P601' THEN 'id' WHEN 'P472' THEN 'number' END
    FROM graph_triples
    UNION ALL
    SELECT 'authority_' || authority_id, link_value,
           CASE authority_id WHEN 200 THEN 'number' WHEN 42 THEN 'item' END
    FROM catalogue_links
)
SELECT origin, bad_value, count(*) AS row_count,
       regexp_full_match(regexp_replace(bad_value, '[ \t\r\n\x{A0}]', '', 'g'), pattern) AS only_spacing
FROM typed
JOIN formats USING (kind)
WHERE bad_value <> '' AND NOT regexp_full_match(bad_value, pattern)
GROUP BY ALL
