-- The serving tables when the latest ingested file wins each key.
-- uses: ingested_kpis
WITH served AS (
    SELECT k.* FROM ingested_kpis k JOIN landing_files USING (object_key)
    QUALIFY row_number() OVER (PARTITION BY day, track_genre, rank
                               ORDER BY modified_at DESC, object_key DESC) = 1
)
SELECT c.day, c.track_genre, c.rank, c.track_name, c.play_count, c.object_key AS song_file,
       s.listen_count, s.unique_listeners, s.total_listen_time, s.avg_listen_time_per_user,
       s.object_key AS stats_file
FROM served c
JOIN served s ON s.rank = 1 AND c.day IS NOT DISTINCT FROM s.day
             AND c.track_genre IS NOT DISTINCT FROM s.track_genre
