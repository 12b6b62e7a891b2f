-- The typed records of the song export files.
-- uses: csv_records
SELECT object_key, modified_at,
       nullif(fields[list_position(header, 'track_id')], '') AS track_id,
       nullif(fields[list_position(header, 'track_name')], '') AS track_name,
       nullif(fields[list_position(header, 'track_genre')], '') AS track_genre,
       nullif(fields[list_position(header, 'artists')], '') AS artists,
       nullif(fields[list_position(header, 'album_name')], '') AS album_name,
       try_cast(regexp_extract(fields[list_position(header, 'duration_ms')],
                               '^ *([+-]?\d+)(\.\d*)? *$', 1) AS BIGINT) AS duration_ms
FROM csv_records WHERE kind = 'songs'
