-- uses: office_phrases, normalize_dates, date_qualifiers
WITH slots(slot, exact, ante, post, for_text, for_item) AS (
    VALUES ('only', 'P106', 'P43', 'P41', 'P73', 'P467'),
           ('begin', 'P49', 'P1124', 'P1126', 'P787', 'P785'),
           ('end', 'P50', 'P1123', 'P1125', 'P788', 'P786')
)
SELECT office_id, side, slot, status,
       CASE bound WHEN 'exact' THEN exact WHEN 'ante' THEN ante WHEN 'post' THEN post END AS property,
       printf('+%04d-00-00T00:00:00Z/%d', date_year, date_precision)
           || if(date_year < 1582, '/J', '') AS time_literal,
       property || chr(9) || time_literal || coalesce((
           SELECT string_agg(chr(9) || if(qualifier = 'text', for_text, for_item)
                             || chr(9) || qualifier_value, '' ORDER BY qualifier_no)
           FROM date_qualifiers q WHERE q.phrase = o.phrase
       ), '') AS clause
FROM office_phrases o
JOIN normalize_dates USING (phrase)
JOIN slots USING (slot)
