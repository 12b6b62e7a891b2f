-- How many of each document's words lie in windows of benchmark items, and of which items.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(13, len(words)) AS size,
           array_to_string(words[start:start + 12], ' ') AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS start
          FROM split WHERE doc_id IS NULL AND len(words) > 0)
), runs AS (
    SELECT doc_id, size, unnest(list_transform(generate_series(1, len(words) - size + 1),
        lambda i: {'start': i, 'passage': array_to_string(words[i:i + size - 1], ' ')}),
        recursive := true)
    FROM split, (SELECT DISTINCT size FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM runs JOIN windows USING (passage, size)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
