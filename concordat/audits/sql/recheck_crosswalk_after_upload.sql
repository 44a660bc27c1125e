-- uses: audit_crosswalk, uploaded_person_links
WITH earlier AS (
    SELECT * FROM audit_crosswalk WHERE check_name <> 'export_repeated_id'
), later AS (
    SELECT 'item_with_several_ids', * FROM uploaded_person_links
    QUALIFY count(*) OVER (PARTITION BY graph_id) > 1
    UNION
    SELECT 'id_on_several_items', * FROM uploaded_person_links
    QUALIFY count(*) OVER (PARTITION BY catalogue_id) > 1
    UNION
    SELECT 'id_not_in_graph', graph_id, catalogue_id FROM person_export
    WHERE graph_id IS NOT NULL
      AND catalogue_id NOT IN (SELECT catalogue_id FROM uploaded_person_links)
)
SELECT *, 'fixed' AS outcome FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, 'introduced' FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'remaining' FROM (FROM earlier INTERSECT FROM later)
