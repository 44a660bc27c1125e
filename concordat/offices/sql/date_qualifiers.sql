-- uses: date_readings
WITH listed AS (
    SELECT phrase, list_filter(
        CASE WHEN rule = 'whole' OR (rule = 'decade' AND lead = '') THEN []
             WHEN rule = 'slash' AND try_cast(tail AS INT) = number + 1 THEN ['or_next_year']
             WHEN rule = 'year' AND tail = '' THEN [
                 if(contains(lead, 'wohl'), 'likely', NULL),
                 if(regexp_matches(lead, '(etwa|ca\.|um) $'), 'circa', NULL),
                 if(contains(lead, 'kurz'), if(ante, 'shortly_before', 'shortly_after'), NULL)]
             ELSE ['text'] END, lambda name: name IS NOT NULL) AS names
    FROM date_readings WHERE of_office AND status = 'ok'
), flat AS (
    SELECT phrase, generate_subscripts(names, 1)::INT AS qualifier_no, unnest(names) AS qualifier
    FROM listed
)
SELECT *, CASE qualifier WHEN 'or_next_year' THEN 'Q912616' WHEN 'likely' THEN 'Q23356'
          WHEN 'circa' THEN 'Q10' WHEN 'shortly_before' THEN 'Q255211'
          WHEN 'shortly_after' THEN 'Q266009' ELSE '"' || phrase || '"' END AS qualifier_value
FROM flat
