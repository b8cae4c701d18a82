"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), wanted AS (
    SELECT id AS item_id, least(len(words), 10) AS n,
        unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split WHERE kind = 'item' AND len(words) > 0
), phrases AS (
    SELECT id, n, unnest(range(1, len(words) - n + 2)) AS first_word,
        unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM split JOIN (SELECT DISTINCT n FROM wanted) ON n <= len(words)
    WHERE kind = 'document'
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + n)) AS word
    FROM phrases JOIN wanted USING (n, phrase)
), per_document AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN per_document USING (id)
WHERE kind = 'document'
"""
