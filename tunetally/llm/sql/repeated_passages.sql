-- Each document without the words in windows of twenty that also start earlier.
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(list_transform(generate_series(1, len(words) - 19),
        lambda i: {'start': i, 'passage': array_to_string(words[i:i + 19], ' ')}), recursive := true)
    FROM split
), repeats AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place, true AS gone FROM repeats
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
