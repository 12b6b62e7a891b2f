-- Plays and listening time in one-hour windows that start every quarter hour.
-- uses: enrich_listens
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, track_genre,
       count(*) AS listen_count, sum(duration_ms)::BIGINT AS total_listen_time
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, listen_time) - to_minutes(unnest([0, 15, 30, 45]))
                    AS window_start
      FROM enrich_listens WHERE listen_time IS NOT NULL)
GROUP BY ALL
