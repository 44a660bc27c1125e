-- uses: resolve_office_places, graph_institutions
SELECT institution_id, first(institution ORDER BY office_id) AS label_de, 'Q153178' AS project_qid,
       institution_id IN (SELECT institution_id FROM graph_institutions) AS already_in_graph,
       count(DISTINCT office_id) AS offices
FROM office_export
JOIN resolve_office_places USING (office_id)
WHERE place_status = 'missing_institution' AND institution_id IS NOT NULL
GROUP BY institution_id
