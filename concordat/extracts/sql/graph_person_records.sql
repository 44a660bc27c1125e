SELECT subj AS graph_id,
       min(obj) FILTER (pred = 'label' AND lang = 'de') AS label_de,
       min(obj) FILTER (pred = 'label' AND lang = 'en') AS label_en,
       min(obj) FILTER (pred = 'P601') AS catalogue_id,
       min(obj) FILTER (pred = 'P472') AS reg_no,
       min(obj) FILTER (pred = 'P76') AS library_no,
       count(DISTINCT obj) FILTER (pred = 'P165') AS office_links,
       greatest(count(DISTINCT obj) FILTER (pred = 'P601'),
                count(DISTINCT obj) FILTER (pred = 'P472'),
                count(DISTINCT obj) FILTER (pred = 'P76')) > 1 AS has_rival_ids
FROM graph_triples
WHERE subj IN (SELECT subj FROM graph_triples WHERE pred = 'P2' AND obj = 'Q7')
GROUP BY subj
