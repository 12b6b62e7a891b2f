-- Each listener and track once, with the track's audience and the listener's number of tracks.
SELECT *, count(*) OVER (PARTITION BY track_id) AS audience,
       count(*) OVER (PARTITION BY user_id) AS tracks
FROM (SELECT DISTINCT user_id, track_id FROM listens
      WHERE user_id IS NOT NULL AND track_id IS NOT NULL)
