-- The listeners that each two genres share.
-- uses: track_labels
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY track_genre) AS size
    FROM (SELECT DISTINCT user_id, track_genre FROM listens JOIN track_labels USING (track_id)
          WHERE user_id IS NOT NULL)
)
SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, a.size AS listeners_a,
       b.size AS listeners_b, count(*) AS shared_listeners,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b USING (user_id) WHERE a.track_genre < b.track_genre
GROUP BY a.track_genre, b.track_genre, a.size, b.size
