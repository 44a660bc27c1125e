-- uses: parse_graph_downloads
SELECT query_name, graph_id,
       CASE WHEN query_name IN ('person_links', 'dioceses') THEN catalogue_id
            WHEN query_name IN ('number_links', 'institutions') THEN number_text END AS link_value,
       min(saved_at) AS first_seen, max(saved_at) AS last_seen,
       count(DISTINCT download_id) AS downloads
FROM parse_graph_downloads
JOIN graph_downloads USING (download_id, query_name)
WHERE graph_id IS NOT NULL AND link_value IS NOT NULL
GROUP BY ALL
