-- The records of the user export files.
-- uses: csv_records
SELECT object_key, modified_at,
       nullif(fields[list_position(header, 'user_id')], '') AS user_id,
       nullif(fields[list_position(header, 'user_name')], '') AS user_name
FROM csv_records WHERE kind = 'users'
