-- Each genre's daily plays against its previous 14 days.
-- uses: enriched_days
WITH daily AS (
    SELECT day, track_genre, count(*) AS n FROM enriched_days WHERE day IS NOT NULL GROUP BY ALL
), scored AS (
    SELECT day FROM (SELECT DISTINCT day FROM daily)
    QUALIFY lag(day, 14) OVER (ORDER BY day) = day - 14
), sums AS (
    SELECT s.day, track_genre, sum(if(d.day = s.day, n, 0)) AS x,
           sum(if(d.day < s.day, n, 0)) AS s1, sum(if(d.day < s.day, n * n, 0)) AS s2
    FROM scored s JOIN daily d ON d.day BETWEEN s.day - 14 AND s.day
    GROUP BY ALL
)
SELECT day, track_genre, x::BIGINT AS listen_count, s1 / 14 AS baseline_mean,
       sqrt((14 * s2 - s1 * s1) / 196) AS baseline_sd,
       (x - baseline_mean) / nullif(baseline_sd, 0) AS z_score,
       (14 * x - s1) * (14 * x - s1) > 9 * (14 * s2 - s1 * s1) AS is_anomaly
FROM sums
