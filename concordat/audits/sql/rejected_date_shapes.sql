-- uses: office_phrases, normalize_dates
SELECT regexp_replace(phrase, '[0-9]+', '#', 'g') AS shape, count(*) AS uses,
       count(DISTINCT office_id) AS offices, count(DISTINCT phrase) AS phrases,
       min(phrase) AS example
FROM office_phrases
JOIN normalize_dates USING (phrase)
WHERE status = 'rejected'
GROUP BY ALL
