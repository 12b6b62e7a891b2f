-- The full chart of each day and genre.
-- uses: enriched_days
SELECT day, track_genre, track_name, count(*) AS play_count,
       count(DISTINCT user_id) AS unique_listeners, sum(duration_ms)::BIGINT AS total_listen_time,
       count(*) / sum(count(*)) OVER (PARTITION BY day, track_genre) AS genre_share,
       row_number() OVER (PARTITION BY day, track_genre
                          ORDER BY count(*) DESC, track_name NULLS LAST)::INTEGER AS rank
FROM enriched_days GROUP BY day, track_genre, track_name
