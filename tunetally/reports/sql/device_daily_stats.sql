-- Plays, listeners and listening time per day and device.
-- uses: enriched_days
SELECT day, device, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       sum(duration_ms)::BIGINT AS total_listen_time,
       count(*) / (SELECT count(*) FROM enriched_days WHERE day IS NOT DISTINCT FROM e.day)
           AS day_share
FROM enriched_days e GROUP BY day, device
