-- Each track's greatest listed length.
SELECT track_id, max(duration_ms) AS length FROM songs GROUP BY ALL
