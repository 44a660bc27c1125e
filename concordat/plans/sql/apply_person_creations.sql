-- uses: create_missing_persons
WITH persons AS (
    SELECT 'new:person:' || catalogue_id AS subj, *
    FROM create_missing_persons
    WHERE 'new:person:' || catalogue_id NOT IN (SELECT subj FROM graph_triples)
      AND NOT regexp_matches(concat(catalogue_id, label, description_de, description_en,
                                    library_no, reg_no, data_link, article_title), '[\t\r\n]')
), cells AS (
    SELECT subj, unnest([
        ['label', label, 'de'], ['label', label, 'en'], ['label', label, 'fr'],
        ['label', label, 'es'], ['description', description_de, 'de'],
        ['description', description_en, 'en'], ['P2', 'Q7'], ['P131', 'Q153178'], ['P154', 'Q18'],
        ['P601', catalogue_id], ['P76', library_no], ['P472', reg_no],
        ['Swikidatawiki', data_link], ['Sdewiki', article_title]
    ]) AS cell
    FROM persons
    UNION ALL
    SELECT subj, ['P165', unnest(string_split(role_groups, ','))] FROM persons WHERE role_groups <> ''
)
SELECT DISTINCT subj, cell[1] AS pred, cell[2] AS obj, cell[3] AS lang
FROM cells
WHERE cell[2] IS NOT NULL
