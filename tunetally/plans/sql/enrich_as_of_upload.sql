-- The landed listens with the details of the last export at or before their file's upload.
-- uses: scan_listen_files, clean_songs, clean_users, exported_songs, exported_users
WITH dated AS (
    SELECT object_key, user_id, track_id, listen_time,
           (SELECT max((e.modified_at, e.object_key))[2] FROM exported_songs e
            WHERE e.track_id = l.track_id AND e.modified_at <= f.modified_at) AS song_export,
           (SELECT max((e.modified_at, e.object_key))[2] FROM exported_users e
            WHERE e.user_id = l.user_id AND e.modified_at <= f.modified_at) AS user_export
    FROM scan_listen_files l JOIN landing_files f USING (object_key)
), song_rows AS (
    SELECT * FROM clean_songs UNION BY NAME SELECT * FROM exported_songs
), user_rows AS (
    SELECT * FROM clean_users UNION BY NAME SELECT * FROM exported_users
)
SELECT d.object_key, d.user_id, d.track_id, listen_time, track_name, track_genre,
       coalesce(artists, 'Unknown') AS artists, coalesce(album_name, 'Unknown') AS album_name,
       duration_ms, user_name, song_export, user_export
FROM dated d
LEFT JOIN song_rows s ON s.track_id = d.track_id AND s.object_key IS NOT DISTINCT FROM song_export
LEFT JOIN user_rows u ON u.user_id = d.user_id AND u.object_key IS NOT DISTINCT FROM user_export
