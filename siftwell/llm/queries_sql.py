"""Brute-force DuckDB SQL reference implementations of some corpus queries, used in tests to verify their results."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"
_BARE_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_REACHED = """reached(node, other) AS (
    SELECT node, other FROM links UNION SELECT r.node, l.other FROM reached r JOIN links l ON r.other = l.node
)"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_WORDS} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS node, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
),
links AS (
    SELECT node, other FROM shared JOIN sizes a ON node = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
),
{_REACHED}
SELECT doc_id, n AS n_shingles, coalesce(min(other), doc_id) AS component_id
FROM sizes LEFT JOIN reached ON node = doc_id GROUP BY doc_id, n
"""

BENCHMARK_CONTAMINATION = f"""
WITH words AS (SELECT doc_id, {_BARE_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_BARE_WORDS} AS w FROM benchmark),
windows AS (
    SELECT item_id, least(len(w), 10) AS n,
        unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS phrase
    FROM items WHERE len(w) > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM words, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
    FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM words) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
),
{_REACHED}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
    coalesce(min(other), vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN reached ON node = vec_id GROUP BY vec_id
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
