-- Listens with their song details.
-- uses: clean_songs
SELECT * FROM listens LEFT JOIN clean_songs USING (track_id)
