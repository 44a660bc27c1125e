-- The drafts are those of the offline stand-in, which keeps the German wording.
-- uses: glossary
SELECT label_de, glossary_en,
       coalesce(glossary_en, if(trim(label_de) <> '', label_de, NULL)) AS label_en,
       CASE WHEN glossary_en IS NOT NULL THEN 'glossary' WHEN label_en IS NOT NULL THEN 'draft'
            ELSE 'failed' END AS origin
FROM (
    SELECT role_name AS label_de FROM office_export
    UNION
    SELECT role_name || ' ' || institution FROM office_export
)
LEFT JOIN glossary USING (label_de)
WHERE label_de IS NOT NULL
