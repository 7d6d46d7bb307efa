"""Brute-force DuckDB reference implementations of selected corpus queries, on the same tables."""

from __future__ import annotations

import string

LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

BENCHMARK_OVERLAP_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark WHERE len(words) > 0),
windows AS (
    SELECT item_id,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM docs, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS ids
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM docs WHERE len(words) > 0),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach(doc_id, root) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT other, root FROM reach JOIN links USING (doc_id))
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(root) AS component_id
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id)
GROUP BY doc_id, size
"""
