SELECT de.obj AS label_de, min(en.obj) AS glossary_en
FROM graph_triples de
JOIN graph_triples en USING (subj, pred)
WHERE pred = 'label' AND de.lang = 'de' AND en.lang = 'en'
GROUP BY ALL
