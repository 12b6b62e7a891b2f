-- Each day's genre statistics as of each arrival date.
-- uses: enriched_days
WITH revisions AS (SELECT DISTINCT day, track_genre, arrived_at::DATE AS as_of FROM enriched_days)
SELECT r.day, r.track_genre, as_of,
       row_number() OVER (PARTITION BY r.day, r.track_genre ORDER BY as_of)::INTEGER AS revision,
       count(*) FILTER (arrived_at::DATE = as_of) AS added_listens,
       count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners
FROM revisions r
JOIN enriched_days e ON e.day IS NOT DISTINCT FROM r.day
                    AND e.track_genre IS NOT DISTINCT FROM r.track_genre
                    AND arrived_at::DATE <= as_of
GROUP BY r.day, r.track_genre, as_of
