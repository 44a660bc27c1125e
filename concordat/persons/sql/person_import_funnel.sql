SELECT chapter, count(*) AS rows_loaded, count(DISTINCT catalogue_id) AS persons,
       count(DISTINCT catalogue_id) FILTER (graph_id IS NULL) AS unlinked,
       count(DISTINCT holder) FILTER (graph_id IS NULL) AS to_create,
       unlinked - to_create AS without_office,
       1 - unlinked / persons AS linked_share
FROM person_export
LEFT JOIN (SELECT DISTINCT catalogue_id AS holder FROM office_export) ON holder = catalogue_id
GROUP BY chapter
