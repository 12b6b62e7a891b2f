-- Each announced file with its distinct messages.
-- uses: announcements
SELECT bucket, object_key, count(DISTINCT message_id) AS message_count,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM announcements GROUP BY ALL
