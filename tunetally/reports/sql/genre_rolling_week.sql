-- Each genre's trailing seven days.
-- uses: enriched_days
SELECT d.day, d.track_genre, count(*) AS listen_count_7d,
       count(DISTINCT user_id) AS unique_listeners_7d,
       sum(duration_ms)::BIGINT AS total_listen_time_7d
FROM (SELECT DISTINCT day, track_genre FROM enriched_days) d
JOIN enriched_days e ON e.track_genre IS NOT DISTINCT FROM d.track_genre
                    AND e.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
