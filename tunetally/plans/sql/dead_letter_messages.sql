-- Each message with a bad body, once.
-- uses: parsed_messages
SELECT message_id, sent_at, reason, count(*) AS deliveries, body
FROM parsed_messages WHERE reason IS NOT NULL GROUP BY ALL
