-- The daily KPIs of the history and the ingested files together.
-- uses: enriched_days, ingested_listens
WITH everything AS (
    SELECT * FROM enriched_days UNION ALL BY NAME SELECT * FROM ingested_listens
), stats AS (
    SELECT day, track_genre, count(*) AS n, count(DISTINCT user_id) AS u, sum(duration_ms) AS t
    FROM everything GROUP BY ALL
), titles AS (
    SELECT day, track_genre, track_name, count(*) AS play_count FROM everything GROUP BY ALL
)
SELECT s.day, s.track_genre, row_number() OVER chart::INTEGER AS rank, track_name, play_count,
       n AS listen_count, u AS unique_listeners, t::BIGINT AS total_listen_time,
       if(u = 0, 0, sign(t) * ((abs(t) * 200000 + u) // (2 * u)) / 1e5) AS avg_listen_time_per_user
FROM stats s
JOIN titles c ON c.day IS NOT DISTINCT FROM s.day
             AND c.track_genre IS NOT DISTINCT FROM s.track_genre
WINDOW chart AS (PARTITION BY s.day, s.track_genre ORDER BY play_count DESC, track_name NULLS LAST)
QUALIFY rank <= 3
