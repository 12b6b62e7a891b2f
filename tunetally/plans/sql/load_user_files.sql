-- The distinct user details in the export files.
-- uses: exported_users
SELECT DISTINCT user_id, user_name FROM exported_users
