-- The listens in the landing area, with song and user details.
-- uses: scan_listen_files, clean_songs, clean_users
SELECT * REPLACE (coalesce(artists, 'Unknown') AS artists,
                  coalesce(album_name, 'Unknown') AS album_name)
FROM scan_listen_files LEFT JOIN clean_songs USING (track_id) LEFT JOIN clean_users USING (user_id)
