-- All daily listening times per listener in each genre, ascending.
-- uses: enriched_days
SELECT track_genre, list(time ORDER BY time) AS times
FROM (SELECT track_genre, user_id, day, sum(duration_ms)::BIGINT AS time FROM enriched_days
      WHERE user_id IS NOT NULL AND day IS NOT NULL AND duration_ms IS NOT NULL GROUP BY ALL)
GROUP BY ALL
