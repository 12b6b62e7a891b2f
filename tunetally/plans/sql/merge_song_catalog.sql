-- The catalogue after each exported track is replaced by its rows in the last file that lists it.
-- uses: clean_songs, exported_songs
WITH winning AS (
    SELECT * EXCLUDE (object_key, modified_at) FROM exported_songs
    WHERE track_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY track_id ORDER BY modified_at DESC, object_key DESC) = 1
)
SELECT DISTINCT *, if(track_id IN (SELECT track_id FROM songs), 'replaced', 'added') AS origin
FROM winning
UNION ALL
SELECT *, 'kept' FROM clean_songs ANTI JOIN winning USING (track_id)
