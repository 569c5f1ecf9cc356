"""Brute-force DuckDB reference queries that tests use to verify some of the corpus reports."""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_DELIMITED_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS length,
        unnest([words[i : i + 9] FOR i IN range(1, greatest(1, len(words) - 9) + 1)]) AS passage
    FROM items WHERE len(words) > 0
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS start,
        unnest([words[i : i + length - 1] FOR i IN range(1, len(words) + 1)]) AS passage
    FROM docs, (SELECT DISTINCT length FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + length)) AS word FROM passages JOIN windows USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_DELIMITED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i : i + 2] FOR i IN range(1, greatest(1, len(words) - 2) + 1)]) AS shingle
    FROM docs WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, len(embedding) AS dimensions, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
pairs AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM usable a JOIN usable b USING (label, dimensions)
),
links AS MATERIALIZED (SELECT one, other FROM pairs WHERE one != other AND cosine >= 0.93),
reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings UNION SELECT vec_id, other FROM reach JOIN links ON one = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
"""
