-- uses: summarize_person_offices
SELECT DISTINCT catalogue_id, displayname AS label,
       biographical_dates || ', ' || summary AS description_de,
       biographical_dates || ', ' || top_group_en AS description_en,
       library_no, reg_no, data_link, article_title, role_groups
FROM person_export
JOIN summarize_person_offices USING (catalogue_id)
WHERE graph_id IS NULL
