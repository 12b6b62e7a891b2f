-- The user table after each exported user is replaced by their rows in the last file with them.
-- uses: clean_users, exported_users
WITH winning AS (
    SELECT user_id, user_name FROM exported_users
    WHERE user_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY modified_at DESC, object_key DESC) = 1
)
SELECT DISTINCT *, if(user_id IN (SELECT user_id FROM users), 'replaced', 'added') AS origin
FROM winning
UNION ALL
SELECT *, 'kept' FROM clean_users ANTI JOIN winning USING (user_id)
