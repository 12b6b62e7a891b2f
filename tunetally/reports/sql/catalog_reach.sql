-- Played share and concentration of each genre's catalogue.
WITH tracks AS (
    SELECT track_genre, (SELECT count(*) FROM listens WHERE track_id = s.track_id) AS x
    FROM (SELECT DISTINCT track_id, track_genre FROM songs WHERE track_id IS NOT NULL) s
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY track_genre ORDER BY x) AS i,
           count(*) OVER (PARTITION BY track_genre) AS n
    FROM tracks
)
SELECT track_genre, n AS listed_tracks, count(*) FILTER (x > 0) AS played_tracks,
       sum(x)::BIGINT AS play_count,
       sum(x) FILTER (i > n - ceil(n / 100)) / nullif(sum(x), 0) AS top_percent_share,
       sum((2 * i - n - 1) * x) / nullif(n * sum(x), 0) AS gini
FROM placed GROUP BY track_genre, n
