"""Brute-force DuckDB reference queries for the corpus reports expressible in SQL. Test use only."""

FAMILY_PHRASE_POSITIONS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
labelled AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER next) AS two,
        concat_ws(' ', two, lead(word, 2) OVER next) AS three,
        CASE WHEN two = 'cc by' THEN 'cc-by' WHEN three = 'general public license' THEN 'gpl'
             WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN labelled USING (doc_id) GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT DISTINCT doc_id, list(word) OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR len(shingle) = 5),
held AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM windows),
sets AS (
    SELECT doc_id, coalesce(size, 0) AS n_shingles,
        if(size > 0, min(doc_id) OVER (PARTITION BY text), doc_id) AS representative_id
    FROM documents LEFT JOIN (SELECT DISTINCT doc_id, size FROM held) USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, n_shingles, min(other) AS component_id, representative_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""
