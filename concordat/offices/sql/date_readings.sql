-- Every date phrase of offices and persons, tried against the rules one at a time.
WITH phrases AS (
    SELECT unnest([date_begin, date_end]) AS phrase FROM office_export
    UNION
    SELECT unnest([date_of_birth, date_of_death]) FROM person_export
), rules(place, rule, pattern) AS (
    VALUES
        (1, 'whole', '^()(\d\d?)\. (?:Jh\.|Jahrhundert)'),
        (2, 'half', '^(\d)\. Hälfte (?:des )?(\d\d?)\. (?:Jhs\.|Jahrhundert)'),
        (3, 'quarter', '^(erstes|zweites|drittes|viertes) Viertel des (\d\d?)\. (?:Jhs\.|Jahrhundert)'),
        (4, 'phase', '^(frühes|Anfang|Mitte|Ende|spätes) (\d\d?)\. (?:Jh\.|Jahrhundert)'),
        (5, 'turn', '^(Wende) zum (\d\d?)\. (?:Jh\.|Jahrhundert)'),
        (6, 'decade', '^(Anfang der )?(\d{3,4})er Jahre'),
        (7, 'bracket', '^\((\d{3,4}) ?\?\) (\d{3,4})'),
        (8, 'between', '^()zwischen (\d{3,4}) und \d{3,4}'),
        (9, 'slash', '^()(\d{3,4})/(\d{3,4})'),
        (10, 'year', '^((?:wohl )?(?:(?:kurz )?(?:bis|vor|spätestens|nach|frühestens|ab|zwischen) )?'
                     || '(?:(?:etwa|ca\.|um) )?)(\d{3,4})(\??)')
), matched AS (
    SELECT phrase, rule, place,
           regexp_extract(phrase, pattern, 1) AS lead,
           regexp_extract(phrase, pattern, 2)::INT AS number,
           regexp_extract(phrase, pattern || '()', 3) AS tail
    FROM phrases
    LEFT JOIN rules ON regexp_matches(phrase, pattern)
    WHERE phrase IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY place) = 1
)
SELECT phrase, rule, lead, number, tail,
       CASE WHEN place > 5 THEN number
            WHEN rule = 'half' THEN 100 * (number - 1) + 50 * try_cast(lead AS INT) - 25
            ELSE 100 * (number - 1) + MAP {
                '': 100, 'erstes': 13, 'zweites': 38, 'drittes': 63, 'viertes': 88, 'frühes': 10,
                'Anfang': 17, 'Mitte': 50, 'Ende': 83, 'spätes': 90, 'Wende': -10
            }[lead] END AS stated_year,
       regexp_matches(phrase, 'bis|vor|spätestens') AS ante,
       regexp_matches(phrase, 'nach|frühestens|ab|zwischen') AS post,
       CASE WHEN phrase = '?' THEN 'unknown'
            WHEN (ante AND post) OR rule IS NULL OR stated_year < 1 THEN 'rejected'
            ELSE 'ok' END AS status,
       if(status = 'ok', stated_year, NULL) AS date_year,
       CASE WHEN status <> 'ok' THEN NULL WHEN place <= 5 THEN 7 WHEN place = 6 THEN 8
            ELSE 9 END AS date_precision,
       CASE WHEN status <> 'ok' THEN NULL WHEN ante THEN 'ante' WHEN post THEN 'post'
            ELSE 'exact' END AS bound,
       phrase IN (SELECT unnest([date_begin, date_end]) FROM office_export) AS of_office
FROM matched
