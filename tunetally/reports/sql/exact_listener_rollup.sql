-- The exact counts that the audience sketches estimate.
WITH periods AS (
    SELECT user_id, track_genre, unnest(['week', 'month', 'all']) AS grain,
           unnest([date_trunc('week', listen_time), date_trunc('month', listen_time), NULL])::DATE
               AS period_start
    FROM listens LEFT JOIN songs USING (track_id)
    WHERE user_id IS NOT NULL AND listen_time IS NOT NULL
)
SELECT grain, period_start, grouping(track_genre) = 1 AS all_genres, track_genre,
       count(DISTINCT user_id) AS listeners
FROM periods GROUP BY grain, period_start, ROLLUP (track_genre)
