-- The exact counts that the heavy-hitter counters estimate.
SELECT *, sum(plays) OVER (PARTITION BY week_start)::BIGINT AS week_plays
FROM (SELECT date_trunc('week', listen_time)::DATE AS week_start, track_id, count(*) AS plays
      FROM listens WHERE track_id IS NOT NULL AND listen_time IS NOT NULL GROUP BY ALL)
