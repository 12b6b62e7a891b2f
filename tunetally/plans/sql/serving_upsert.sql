-- The serving tables when the highest file number wins each key.
-- uses: kpis_per_file
WITH served AS (
    SELECT * FROM kpis_per_file
    QUALIFY file_no = max(file_no) OVER (PARTITION BY day, track_genre, rank)
)
SELECT c.day, c.track_genre, c.rank, c.track_name, c.play_count, c.file_no AS song_file_no,
       s.listen_count, s.unique_listeners, s.total_listen_time, s.avg_listen_time_per_user,
       s.file_no AS stats_file_no
FROM served c
JOIN served s ON s.rank = 1 AND c.day IS NOT DISTINCT FROM s.day
             AND c.track_genre IS NOT DISTINCT FROM s.track_genre
