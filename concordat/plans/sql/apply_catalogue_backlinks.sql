-- uses: backfill_catalogue_links
WITH original AS (
    SELECT DISTINCT item_id, link_value FROM catalogue_links WHERE authority_id = 42
), inserted AS (
    SELECT item_id, graph_id
    FROM backfill_catalogue_links
    JOIN catalogue_corpus ON id_public = catalogue_id AND item_id IS NOT NULL
)
SELECT *, false AS is_new FROM original
UNION ALL
SELECT *, true FROM (FROM inserted EXCEPT FROM original)
