-- Announced files against landed files.
-- uses: announcements
WITH announced AS (
    SELECT bucket, coalesce(decoded_key, object_key) AS object_key, object_key AS raw_key,
           message_id, sent_at
    FROM announcements
)
SELECT bucket, object_key,
       CASE WHEN count(message_id) = 0 THEN 'unannounced'
            WHEN modified_at IS NULL THEN 'missing' ELSE 'matched' END AS status,
       count(DISTINCT message_id) AS message_count, min(sent_at) AS first_sent_at, modified_at,
       status = 'matched' AND bool_and(raw_key <> object_key) AS needs_decoding
FROM (SELECT * FROM announced FULL JOIN landing_files USING (bucket, object_key))
GROUP BY bucket, object_key, modified_at
