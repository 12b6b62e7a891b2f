-- Plays per day, genre and title.
-- uses: enriched_days
SELECT day, track_genre, track_name, count(*) AS play_count FROM enriched_days GROUP BY ALL
