-- Each complete listen once, with the listener's next play.
SELECT *, lead(listen_time) OVER in_order AS next_time,
       lead(track_id) OVER in_order AS next_track_id
FROM (SELECT DISTINCT user_id, track_id, listen_time FROM listens
      WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL)
WINDOW in_order AS (PARTITION BY user_id ORDER BY listen_time, track_id)
