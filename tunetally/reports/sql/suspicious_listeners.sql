-- Listeners with more than 24 hours of plays in a day.
-- uses: plays, track_lengths
SELECT user_id, day, sum(n * coalesce(length, 0))::BIGINT AS total_listen_time,
       sum(n)::BIGINT AS play_count, count(*) AS track_count,
       first(track_id ORDER BY n DESC, track_id) AS top_track_id, max(n) AS top_track_plays
FROM (SELECT user_id, listen_time::DATE AS day, track_id, count(*) AS n FROM plays GROUP BY ALL)
LEFT JOIN track_lengths USING (track_id)
GROUP BY ALL HAVING total_listen_time > 86400000
