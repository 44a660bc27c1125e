WITH documents AS (
    SELECT DISTINCT response_id, requested_id, if(json_valid(body), body, NULL) AS document
    FROM lookup_responses
), answers AS (
    SELECT response_id, requested_id,
           json_extract_string(document, '$.persons[0].catalogueId') AS current_id,
           json_extract_string(document, '$.persons[0].identifier.Graph') AS address
    FROM documents
)
SELECT response_id, requested_id, current_id IS NOT NULL AS usable, current_id,
       if(usable, string_split(address, '/')[-1], NULL) AS back_link,
       current_id <> requested_id AS redirected
FROM answers
