-- uses: resolved_office_rows, office_date_claims, office_phrases, date_qualifiers
SELECT o.office_id,
       concat_ws(chr(9), graph_id, 'P165', inst_role_qid, 'S601', '"' || catalogue_id || '"',
                 b.clause, e.clause) AS line
FROM resolved_office_rows o
LEFT JOIN office_date_claims b ON b.office_id = o.office_id AND b.side = 'begin'
LEFT JOIN office_date_claims e ON e.office_id = o.office_id AND e.side = 'end'
WHERE disposition = 'ready'
  AND NOT regexp_matches(graph_id || inst_role_qid || catalogue_id, '[\t\r\n]')
  AND o.office_id NOT IN (
      SELECT office_id FROM office_phrases JOIN date_qualifiers USING (phrase)
      WHERE regexp_matches(qualifier_value, '[\t\r\n]')
  )
