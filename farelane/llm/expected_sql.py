"""Independent DuckDB reference SQL for the corpus queries whose expected results can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_PUNCTUATION_SPLIT_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents)
WINDOW equal AS (PARTITION BY plain)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS w FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id,
           list_distinct([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2)) IF len(w) > 0])
               AS s
    FROM words
), shingles AS MATERIALIZED (SELECT doc_id, len(s) AS n, unnest(s) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, len(s) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

BENCHMARK_HITS = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_PUNCTUATION_SPLIT_WORDS} AS w, least(len(w), 10) AS n FROM benchmark),
windows AS MATERIALIZED (
    SELECT item, n, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM items WHERE n > 0
), words AS MATERIALIZED (SELECT doc_id, {_PUNCTUATION_SPLIT_WORDS} AS w FROM documents),
phrases AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS first_word,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM words, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit_words, list_sort(list(DISTINCT item)) AS hit_items
    FROM (SELECT doc_id, item, unnest(range(first_word, first_word + n)) AS word
          FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, ifnull(hit_words, 0) AS n_hit, ifnull(len(hit_items), 0) AS n_items,
       sha256(ifnull(array_to_string(hit_items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
"""
