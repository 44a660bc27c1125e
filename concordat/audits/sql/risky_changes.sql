-- uses: proposed_changes
SELECT job_name, target_id, 'competing' AS risk
FROM proposed_changes a JOIN proposed_changes b USING (job_name, target_id)
WHERE a.added <> b.added
UNION
SELECT job_name, a.target_id, 'shared_value'
FROM proposed_changes a JOIN proposed_changes b USING (job_name, added)
WHERE a.target_id <> b.target_id
UNION
SELECT job_name, target_id, 'undone'
FROM proposed_changes a JOIN proposed_changes b USING (job_name, target_id)
WHERE a.added = b.removed
