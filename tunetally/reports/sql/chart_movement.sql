-- Each top three against that of the day before.
-- uses: top_songs_per_genre
WITH today AS (
    SELECT day, [track_genre] AS genre, [track_name] AS title, rank
    FROM top_songs_per_genre WHERE day IS NOT NULL
), compared AS (
    SELECT * FROM today
    FULL JOIN (SELECT day + 1 AS day, genre, title, rank AS previous_rank FROM today)
        USING (day, genre, title)
)
SELECT day, genre[1] AS track_genre, title[1] AS track_name, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'out'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement
FROM compared SEMI JOIN today USING (day, genre)
