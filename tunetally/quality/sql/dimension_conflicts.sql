-- Tracks and users with several versions. A list around a value makes null count as one.
-- uses: clean_songs, clean_users
WITH conflicts AS (
    SELECT 'songs' AS dimension, track_id AS conflict_id, count(*) AS version_count,
           concat_ws(',', if(count(DISTINCT [album_name]) > 1, 'album_name', NULL),
                          if(count(DISTINCT [artists]) > 1, 'artists', NULL),
                          if(count(DISTINCT [duration_ms]) > 1, 'duration_ms', NULL),
                          if(count(DISTINCT [track_genre]) > 1, 'track_genre', NULL),
                          if(count(DISTINCT [track_name]) > 1, 'track_name', NULL)) AS differing,
           (SELECT count(*) FROM listens WHERE track_id = s.track_id) AS listen_rows
    FROM clean_songs s GROUP BY track_id
    UNION ALL
    SELECT 'users', user_id, count(*), 'user_name',
           (SELECT count(*) FROM listens WHERE user_id = u.user_id)
    FROM clean_users u GROUP BY user_id
)
SELECT *, listen_rows * (version_count - 1) AS extra_rows
FROM conflicts WHERE version_count > 1 AND conflict_id IS NOT NULL
