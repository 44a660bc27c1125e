WITH documents AS (
    SELECT download_id, query_name,
           json_extract(if(json_valid(body), body, NULL), '$.results.bindings[*]') AS bindings
    FROM graph_downloads
)
SELECT download_id, query_name, generate_subscripts(bindings, 1) AS n, unnest(bindings) AS b
FROM documents
