-- Genre statistics by day, week, month and all time.
-- uses: enriched_days
WITH periods AS (
    SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
           unnest([day, date_trunc('week', day)::DATE, date_trunc('month', day)::DATE, NULL])
               AS period_start
    FROM enriched_days
), counted AS (
    SELECT grain, period_start, grouping(track_genre) = 1 AS all_genres, track_genre,
           count(*) AS n, count(DISTINCT user_id) AS u, sum(duration_ms) AS t
    FROM periods WHERE day IS NOT NULL OR grain = 'all'
    GROUP BY grain, period_start, ROLLUP (track_genre)
)
SELECT * EXCLUDE (n, u, t),
       n AS listen_count, u AS unique_listeners, t::BIGINT AS total_listen_time,
       if(u = 0, 0, sign(t) * ((abs(t) * 200000 + u) // (2 * u)) / 1e5) AS avg_listen_time_per_user
FROM counted
