-- uses: create_missing_persons
WITH pairs AS (
    SELECT catalogue_id, list_filter([
        ['Lde', label], ['Len', label], ['Lfr', label], ['Les', label],
        ['Dde', description_de], ['Den', description_en],
        ['P2', 'Q7'], ['P131', 'Q153178'], ['P154', 'Q18'],
        ['P601', catalogue_id], ['P76', library_no], ['P472', reg_no],
        ['Swikidatawiki', data_link], ['Sdewiki', article_title]
    ] || [['P165', qid] FOR qid IN string_split(role_groups, ',') IF qid <> ''],
    lambda pair: pair[2] IS NOT NULL) AS pairs
    FROM create_missing_persons
)
SELECT catalogue_id,
       array_to_string(['CREATE'] || [
           concat_ws(chr(9), 'LAST', p[1],
                     if(p[1] IN ('P2', 'P131', 'P154', 'P165'), p[2], '"' || p[2] || '"'))
           FOR p IN pairs
       ], chr(10)) AS commands,
       (len(pairs) + 1)::INT AS line_count
FROM pairs
WHERE NOT regexp_matches(array_to_string(flatten(pairs), ''), '[\t\r\n]')
