-- Every column of both results as a text attribute.
-- uses: genre_stats, top_songs_per_genre
SELECT 'genre_stats' AS table_name, day, track_genre, NULL::INTEGER AS rank,
       unnest(['day', 'track_genre', 'listen_count', 'unique_listeners', 'total_listen_time',
               'avg_listen_time_per_user']) AS attribute,
       unnest([day::TEXT, track_genre, listen_count::TEXT, unique_listeners::TEXT,
               total_listen_time::TEXT, printf('%.5f', avg_listen_time_per_user)]) AS value
FROM genre_stats
UNION ALL
SELECT 'top_songs_per_genre', day, track_genre, rank,
       unnest(['day', 'track_genre', 'track_name', 'play_count', 'rank']),
       unnest([day::TEXT, track_genre, track_name, play_count::TEXT, rank::TEXT])
FROM top_songs_per_genre
