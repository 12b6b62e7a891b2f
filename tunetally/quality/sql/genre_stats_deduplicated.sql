-- Genre statistics with each event counted once per genre.
WITH counted AS (
    SELECT listen_time::DATE AS day, track_genre,
           count(*) AS n, count(DISTINCT user_id) AS u, sum(length) AS t
    FROM (SELECT DISTINCT user_id, track_id, listen_time FROM listens)
    LEFT JOIN (SELECT track_id, track_genre, max(duration_ms) AS length FROM songs GROUP BY ALL)
        USING (track_id)
    GROUP BY ALL
)
SELECT day, track_genre, n AS listen_count, u AS unique_listeners, t::BIGINT AS total_listen_time,
       if(u = 0, 0, sign(t) * ((abs(t) * 200000 + u) // (2 * u)) / 1e5) AS avg_listen_time_per_user
FROM counted
