-- Last-file-wins serving rows against the true KPIs.
-- uses: serving_upsert, genre_stats, top_songs_per_genre, enriched_days
WITH served AS (
    SELECT [day] AS d, [track_genre] AS g, listen_count, unique_listeners,
           max(track_name) FILTER (rank = 1) AS leader,
           count(*) FILTER (song_file_no <> stats_file_no) AS stale_ranks
    FROM serving_upsert GROUP BY ALL
), files AS (
    SELECT [day] AS d, [track_genre] AS g, count(DISTINCT file_no) AS file_count
    FROM enriched_days GROUP BY ALL
), leaders AS (
    SELECT [day] AS d, [track_genre] AS g, track_name FROM top_songs_per_genre WHERE rank = 1
)
SELECT day, track_genre, file_count,
       s.listen_count AS served_listen_count, t.listen_count AS true_listen_count,
       s.unique_listeners AS served_listeners, t.unique_listeners AS true_listeners,
       leader IS DISTINCT FROM track_name AS top_song_differs, stale_ranks
FROM (SELECT *, [day] AS d, [track_genre] AS g FROM genre_stats) t
JOIN served s USING (d, g) JOIN files USING (d, g) JOIN leaders USING (d, g)
