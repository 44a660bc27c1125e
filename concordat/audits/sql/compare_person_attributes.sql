WITH exported AS (
    SELECT catalogue_id, graph_id, unnest(['displayname', 'reg_no', 'library_no']) AS field_name,
           unnest(['label', 'P472', 'P76']) AS pred,
           unnest([displayname, reg_no, library_no]) AS export_value
    FROM person_export WHERE graph_id IS NOT NULL
), stated AS (
    SELECT subj AS graph_id, pred, obj FROM graph_triples WHERE pred <> 'label' OR lang = 'de'
)
SELECT catalogue_id, graph_id, field_name, export_value, min(obj) AS graph_value,
       CASE WHEN graph_id NOT IN (SELECT subj FROM graph_triples) THEN 'no_item'
            WHEN count(obj) = 0 THEN 'absent' ELSE 'different' END AS finding
FROM exported
LEFT JOIN stated USING (graph_id, pred)
WHERE export_value IS NOT NULL
GROUP BY catalogue_id, graph_id, field_name, export_value
HAVING count(*) FILTER (obj = export_value) = 0
