-- uses: parse_graph_downloads, graph_person_links, graph_number_links
WITH earlier AS (
    SELECT query_name, graph_id,
           CASE query_name WHEN 'person_links' THEN catalogue_id
                WHEN 'number_links' THEN number_text END AS link_value
    FROM parse_graph_downloads WHERE graph_id IS NOT NULL AND link_value IS NOT NULL
), later(query_name, graph_id, link_value) AS (
    SELECT 'person_links', * FROM graph_person_links
    UNION ALL
    SELECT 'number_links', * FROM graph_number_links
)
SELECT *, if(EXISTS (FROM earlier o WHERE o.query_name = l.query_name AND o.graph_id = l.graph_id),
             'new_value', 'new_item') AS drift
FROM (FROM later EXCEPT FROM earlier) l
UNION ALL
SELECT *, if(EXISTS (FROM later o WHERE o.query_name = l.query_name AND o.graph_id = l.graph_id),
             'dropped_value', 'dropped_item')
FROM (FROM earlier EXCEPT FROM later) l
