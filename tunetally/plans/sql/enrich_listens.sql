-- Listens with song and user details.
-- uses: join_songs, clean_users
SELECT * REPLACE (coalesce(artists, 'Unknown') AS artists,
                  coalesce(album_name, 'Unknown') AS album_name)
FROM join_songs LEFT JOIN clean_users USING (user_id)
