-- Active, new and returning listeners per day.
WITH active AS (
    SELECT *, lag(day) OVER (PARTITION BY user_id ORDER BY day) AS previous
    FROM (SELECT DISTINCT user_id, listen_time::DATE AS day FROM listens
          WHERE user_id IS NOT NULL AND listen_time IS NOT NULL)
)
SELECT d.day, count(*) FILTER (a.day = d.day) AS active_1d,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       count(*) FILTER (a.day = d.day AND previous IS NULL) AS new_listeners,
       count(*) FILTER (a.day = d.day AND previous < d.day - 7) AS returned_listeners
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
