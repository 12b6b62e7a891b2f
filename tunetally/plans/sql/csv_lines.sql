-- The non-empty lines of all landed and exported files, with their fields. Line 0 is the header.
WITH files AS (
    SELECT 'listens' AS kind, object_key, modified_at, content FROM landing_files
    UNION ALL
    SELECT kind, object_key, modified_at, content FROM catalog_files
), split AS (
    SELECT *, list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                          lambda line: line <> '') AS lines
    FROM files
), numbered AS (
    SELECT kind, object_key, modified_at, generate_subscripts(lines, 1) - 1 AS record_no,
           unnest(lines) AS raw_line
    FROM split
)
SELECT *, list_transform(regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                         lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
FROM numbered
