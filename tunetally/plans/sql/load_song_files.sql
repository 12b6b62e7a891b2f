-- The distinct song details in the export files.
-- uses: exported_songs
SELECT DISTINCT * EXCLUDE (object_key, modified_at) FROM exported_songs
