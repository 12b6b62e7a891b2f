-- Runs of consecutive days in a genre's top three.
-- uses: top_songs_per_genre
WITH marked AS (
    SELECT *, lag(day) OVER song IS DISTINCT FROM day - 1 AS opens
    FROM top_songs_per_genre WHERE day IS NOT NULL
    WINDOW song AS (PARTITION BY track_genre, track_name ORDER BY day)
), dated AS (
    SELECT *, max(day) FILTER (opens) OVER (PARTITION BY track_genre, track_name ORDER BY day)
                  AS first_day
    FROM marked
)
SELECT track_genre, track_name, first_day, max(day) AS last_day, count(*) AS day_count,
       min(rank) AS best_rank, count(*) FILTER (rank = 1) AS days_at_top,
       sum(play_count)::BIGINT AS play_count
FROM dated GROUP BY ALL
