-- uses: date_readings
WITH years AS (
    SELECT phrase, date_year FROM date_readings WHERE date_precision = 9 AND bound = 'exact'
), lives AS (
    SELECT catalogue_id, min(b.date_year) AS birth_year, max(d.date_year) AS death_year
    FROM person_export
    LEFT JOIN years b ON b.phrase = date_of_birth
    LEFT JOIN years d ON d.phrase = date_of_death
    GROUP BY ALL
), periods AS (
    SELECT office_id, b.date_year AS begin_year, e.date_year AS end_year, birth_year, death_year
    FROM office_export
    LEFT JOIN lives USING (catalogue_id)
    LEFT JOIN years b ON b.phrase = date_begin
    LEFT JOIN years e ON e.phrase = date_end
)
SELECT 'ends_before_begin' AS problem, * FROM periods WHERE end_year < begin_year
UNION
SELECT 'before_birth', * FROM periods WHERE begin_year < birth_year OR end_year < birth_year
UNION
SELECT 'after_death', * FROM periods WHERE begin_year > death_year OR end_year > death_year
