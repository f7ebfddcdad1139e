"""Brute-force DuckDB reference queries for the operations that can be expressed in SQL."""

TOP_MATCHES = """
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score
FROM scores QUALIFY rank <= 5
"""

EMBEDDING_NEIGHBOURS = """
WITH vectors AS (
    SELECT DISTINCT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
        AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score
FROM scores QUALIFY rank <= 20
"""

DEDUPLICATED_LINES = """
WITH lines AS (
    SELECT doc_id, source, line, number, trim(line, ' ' || chr(9) || chr(13) || chr(160)) AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS parts(line, number)
),
boilerplate AS (
    SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 5
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT shared), '') AS text,
        count(*) FILTER (shared) AS removed
    FROM (SELECT *, bare IN (FROM boilerplate) AS shared FROM lines)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed, 0)::INTEGER AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, words[start : start + 4] AS shingle
    FROM (
        SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\p{Z}]+') AS words
        FROM documents
    ), unnest(generate_series(1, greatest(len(words) - 4, 1))) AS starts(start)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
