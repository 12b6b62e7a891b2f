-- The top songs beside the statistics of their day and genre.
-- uses: top_songs_per_genre, genre_stats
SELECT c.day, c.track_genre, rank, track_name, play_count, s.* EXCLUDE (day, track_genre)
FROM top_songs_per_genre c
JOIN genre_stats s ON c.day IS NOT DISTINCT FROM s.day
                  AND c.track_genre IS NOT DISTINCT FROM s.track_genre
