-- Genre statistics of the listens that came before the second midnight after their day.
-- uses: enriched_days
SELECT day, track_genre, count(*) FILTER (NOT late) AS listen_count,
       count(DISTINCT user_id) FILTER (NOT late) AS unique_listeners,
       sum(duration_ms) FILTER (NOT late)::BIGINT AS total_listen_time,
       count(*) FILTER (late) AS late_count
FROM (SELECT *, arrived_at >= day + INTERVAL 2 DAY AS late FROM enriched_days)
WHERE day IS NOT NULL GROUP BY ALL
