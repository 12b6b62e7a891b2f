-- Top songs and genre statistics of each ingested file on its own.
-- uses: ingested_listens
WITH stats AS (
    SELECT object_key, day, track_genre,
           count(*) AS n, count(DISTINCT user_id) AS u, sum(duration_ms) AS t
    FROM ingested_listens GROUP BY ALL
), titles AS (
    SELECT object_key, day, track_genre, track_name, count(*) AS play_count
    FROM ingested_listens GROUP BY ALL
)
SELECT s.object_key, s.day, s.track_genre, row_number() OVER chart::INTEGER AS rank,
       track_name, play_count,
       n AS listen_count, u AS unique_listeners, t::BIGINT AS total_listen_time,
       if(u = 0, 0, sign(t) * ((abs(t) * 200000 + u) // (2 * u)) / 1e5) AS avg_listen_time_per_user
FROM stats s
JOIN titles c ON c.object_key = s.object_key AND c.day IS NOT DISTINCT FROM s.day
             AND c.track_genre IS NOT DISTINCT FROM s.track_genre
WINDOW chart AS (PARTITION BY s.object_key, s.day, s.track_genre
                 ORDER BY play_count DESC, track_name NULLS LAST)
QUALIFY rank <= 3
