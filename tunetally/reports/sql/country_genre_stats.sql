-- Genre listening by country.
-- uses: enrich_listens
WITH countries AS (
    SELECT user_id, min(translate(country, 'abcdefghijklmnopqrstuvwxyz',
                                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS country
    FROM users GROUP BY user_id
), cells AS (
    SELECT country, track_genre, count(*) AS listen_count,
           count(DISTINCT user_id) AS unique_listeners
    FROM enrich_listens LEFT JOIN countries USING (user_id) GROUP BY ALL
)
SELECT *, listen_count / sum(listen_count) OVER (PARTITION BY country) AS country_share,
       country_share
           / (sum(listen_count) OVER (PARTITION BY track_genre) / sum(listen_count) OVER ()) AS lift
FROM cells
