-- uses: uploaded_person_links
SELECT graph_id, catalogue_id
FROM uploaded_person_links
WHERE NOT starts_with(catalogue_id, 'CAT-Pers-EPISC')
  AND catalogue_id IN (SELECT catalogue_id FROM person_export WHERE graph_id IS NULL)
