-- The five most played genres of each day.
-- uses: song_plays
WITH genres AS (
    SELECT day, track_genre, sum(play_count)::BIGINT AS listen_count,
           sum(play_count) / sum(sum(play_count)) OVER (PARTITION BY day) AS day_share,
           first(track_name ORDER BY play_count DESC, track_name)
               FILTER (track_name IS NOT NULL) AS top_song
    FROM song_plays GROUP BY day, track_genre
)
SELECT day,
       row_number() OVER (PARTITION BY day
                          ORDER BY listen_count DESC, track_genre)::INTEGER AS rank,
       track_genre, listen_count, day_share, top_song
FROM genres WHERE track_genre IS NOT NULL QUALIFY rank <= 5
