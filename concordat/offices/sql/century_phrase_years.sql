-- uses: date_readings
SELECT phrase, number AS century, rule AS portion, stated_year AS date_year
FROM date_readings
WHERE of_office AND rule IN ('whole', 'half', 'quarter', 'phase', 'turn')
