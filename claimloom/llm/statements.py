"""DuckDB reference queries for some of the plans. They assume unique ids and favour clarity over scalability."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS one ON one.doc_id = a
    JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * common >= 75 * (one.n_shingles + other.n_shingles - common)
), reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, count(*) AS component_size,
       min(member) = doc_id AS is_representative
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_MATCHES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) gram
    FROM items WHERE width > 0
), windows AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS gram
    FROM texts, (SELECT DISTINCT width FROM items WHERE width > 0)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM windows JOIN item_windows USING (gram)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

REPEATED_WINDOWS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS gram
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, place + 35 <= n_words AND count(*) OVER (PARTITION BY gram) > 1 AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
