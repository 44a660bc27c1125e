"""Brute-force DuckDB SQL reference implementations to independently validate some `queries`."""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
    )) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), intersections AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM intersections JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id,
       count(*) OVER (PARTITION BY min(other)) AS component_size
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BEST_INNER_PRODUCTS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM components q JOIN components c USING (place)
    WHERE q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

_TERMS_SQL = r"""coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
), [])"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, {_TERMS_SQL} AS words FROM documents
), windows AS MATERIALIZED (
    SELECT DISTINCT item_id, least(len(words), 10) AS size, unnest(list_transform(
        generate_series(1, greatest(len(words) - 9, 1)),
        lambda i: array_to_string(words[i : i + 9], ' ')
    )) AS phrase
    FROM (SELECT item_id, {_TERMS_SQL} AS words FROM benchmark)
    WHERE len(words) > 0
), runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
), phrases AS (
    SELECT doc_id, place, size, array_to_string(run[1 : size], ' ') AS phrase
    FROM runs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM phrases JOIN windows USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

BEST_MATCHING_DOCUMENTS_SQL = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents)
    GROUP BY ALL
), corpus AS MATERIALIZED (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf)::BIGINT AS words FROM counts
), norms AS (
    SELECT doc_id, 25 + 75 * sum(tf)::BIGINT * docs // words AS norm
    FROM counts, corpus
    GROUP BY doc_id, docs, words
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus
    GROUP BY term, docs
), scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
