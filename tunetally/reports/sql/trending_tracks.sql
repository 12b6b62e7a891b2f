-- The twenty tracks that gained most listeners in each week.
-- uses: plays
WITH weekly AS (
    SELECT date_trunc('week', listen_time)::DATE AS week_start, track_id,
           count(DISTINCT user_id) AS listeners
    FROM plays GROUP BY ALL
), gains AS (
    SELECT w.*, coalesce(p.listeners, 0) AS previous_listeners,
           w.listeners - previous_listeners AS gain
    FROM weekly w LEFT JOIN weekly p ON p.track_id = w.track_id AND p.week_start = w.week_start - 7
    WHERE w.week_start - 7 IN (SELECT week_start FROM weekly)
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, track_id)::INTEGER AS rank,
       track_id, (SELECT min(track_name) FROM songs WHERE track_id = g.track_id) AS track_name,
       listeners, previous_listeners, gain
FROM gains g WHERE gain > 0 QUALIFY rank <= 20
