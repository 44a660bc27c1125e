-- uses: graph_person_links, graph_number_links, register_live_links
WITH RECURSIVE mentions AS (
    SELECT catalogue_id, graph_id, reg_no FROM person_export
    UNION ALL
    SELECT catalogue_id, graph_id, NULL FROM graph_person_links
    UNION ALL
    SELECT NULL, graph_id, reg_no FROM graph_number_links
    UNION ALL
    SELECT p.catalogue_id, l.graph_id, l.reg_no
    FROM register_live_links l JOIN register_persons p USING (register_id)
), ties AS (
    SELECT ['catalogue:' || nullif(catalogue_id, ''), 'graph:' || nullif(graph_id, ''),
            'number:' || nullif(reg_no, '')] AS nodes
    FROM mentions
), edges AS (
    SELECT DISTINCT a, b FROM ties, unnest(nodes) one(a), unnest(nodes) other(b)
    WHERE a IS NOT NULL AND b IS NOT NULL
), reached(node, origin) AS (
    SELECT a, a FROM edges
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = node AND origin < b
)
SELECT node, cluster_id, count(*) OVER w AS cluster_size,
       count(*) FILTER (node LIKE 'catalogue:%') OVER w > 1
           OR count(*) FILTER (node LIKE 'graph:%') OVER w > 1 AS tangled
FROM (SELECT node, min(origin) AS cluster_id FROM reached GROUP BY node)
WINDOW w AS (PARTITION BY cluster_id)
