-- One summary per listener.
-- uses: plays, track_lengths, track_labels
WITH favourites AS (
    SELECT user_id, first(track_genre ORDER BY n DESC, track_genre) AS top_genre
    FROM (SELECT user_id, track_genre, count(*) AS n
          FROM plays JOIN track_labels USING (track_id) GROUP BY ALL)
    GROUP BY ALL
)
SELECT user_id, (SELECT min(user_name) FROM users WHERE user_id = p.user_id) AS user_name,
       count(*) AS play_count, count(DISTINCT listen_time::DATE) AS active_days,
       count(DISTINCT track_id) AS track_count, min(listen_time) AS first_listen,
       max(listen_time) AS last_listen, sum(length)::BIGINT AS total_listen_time, top_genre
FROM plays p LEFT JOIN track_lengths USING (track_id) LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_genre
