-- uses: resolved_office_rows, create_office_statements
SELECT office_id, chapter, disposition, line
FROM resolved_office_rows
LEFT JOIN create_office_statements USING (office_id)
