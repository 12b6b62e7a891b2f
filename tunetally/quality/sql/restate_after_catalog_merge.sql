-- Genre statistics that differ under the merged catalogue.
-- uses: clean_songs, clean_users, merge_song_catalog
WITH sides AS (
    SELECT false AS merged, * FROM listens LEFT JOIN clean_songs USING (track_id)
    UNION ALL BY NAME
    SELECT true AS merged, * FROM listens LEFT JOIN merge_song_catalog USING (track_id)
)
SELECT listen_time::DATE AS day, track_genre,
       count(*) FILTER (NOT merged) AS old_listen_count,
       count(*) FILTER (merged) AS new_listen_count,
       count(DISTINCT user_id) FILTER (NOT merged) AS old_unique_listeners,
       count(DISTINCT user_id) FILTER (merged) AS new_unique_listeners,
       sum(duration_ms) FILTER (NOT merged)::BIGINT AS old_total_listen_time,
       sum(duration_ms) FILTER (merged)::BIGINT AS new_total_listen_time
FROM sides LEFT JOIN clean_users USING (user_id)
GROUP BY ALL
HAVING old_listen_count <> new_listen_count OR old_unique_listeners <> new_unique_listeners
    OR old_total_listen_time IS DISTINCT FROM new_total_listen_time
