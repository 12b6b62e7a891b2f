-- The flawed records of valid files.
-- uses: landed_records
SELECT object_key, record_no,
       CASE WHEN NOT complete THEN 'field_count'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN track_id IS NULL THEN 'no_track'
            WHEN listen_time IS NULL THEN 'bad_time' END AS reason,
       raw_line
FROM landed_records WHERE reason IS NOT NULL
