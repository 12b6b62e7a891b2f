-- One row per delivery and announced file.
-- uses: parsed_messages
WITH entries AS (
    SELECT message_id, sent_at, generate_subscripts(records, 1)::INTEGER AS record_no,
           unnest(records) AS entry
    FROM parsed_messages WHERE reason IS NULL
)
SELECT message_id, sent_at, record_no,
       entry ->> '$.s3.bucket.name' AS bucket,
       entry ->> '$.s3.object.key' AS object_key,
       CASE WHEN regexp_full_match(object_key, '(?s)([^%]|%[0-9A-Fa-f]{2})*')
            THEN url_decode(replace(object_key, '+', ' ')) END AS decoded_key
FROM entries
