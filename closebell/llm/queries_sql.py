"""Brute-force DuckDB SQL for the corpus queries with exact results, enumerating every window."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_WORDS.format(_LOWER_CASE)} AS words FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([array_to_string(words[n : n + 4], ' ')
        FOR n IN generate_series(1, least(len(words), greatest(len(words) - 4, 1)))]) AS shingles
    FROM split),
held AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id AS tail, other.doc_id AS head
    FROM held one JOIN held other USING (shingle)
    GROUP BY tail, head, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, head FROM reached JOIN links ON tail = node)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(node) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
        unnest([md5(array_to_string(words[n : n + 49], ' '))
            FOR n IN generate_series(1, len(words) - 49)]) AS passage
    FROM split),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM places),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

REPEATED_BYTE_SPANS = """
WITH spelled AS (SELECT doc_id, hex(encode(text)) AS digits, strlen(text) AS size FROM documents),
stretches AS MATERIALIZED (
    SELECT doc_id, start, size - start AS rest, substr(digits, 2 * start + 1, 900) AS digits
    FROM (SELECT *, unnest(range(0, size, 50)) AS start FROM spelled)),
places AS (
    SELECT doc_id, start + n AS place, substr(digits, 2 * n + 1, 2) AS byte,
        IF(n + 400 <= rest, hash(substr(digits, 2 * n + 1, 800)), NULL) AS string
    FROM (SELECT *, unnest(range(least(rest, 50))) AS n FROM stretches)),
judged AS (
    SELECT *, count(string) OVER (PARTITION BY string) > 1 AS repeats FROM places),
covered AS (
    SELECT *, bool_or(repeats) OVER (along ROWS 399 PRECEDING) AS gone,
        bool_or(repeats) OVER (along ROWS BETWEEN 400 PRECEDING AND 1 PRECEDING) AS follows_gone
    FROM judged WINDOW along AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (gone AND follows_gone IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
