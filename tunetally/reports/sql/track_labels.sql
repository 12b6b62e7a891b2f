-- Each track's non-null genres.
SELECT DISTINCT track_id, track_genre FROM songs
WHERE track_id IS NOT NULL AND track_genre IS NOT NULL
