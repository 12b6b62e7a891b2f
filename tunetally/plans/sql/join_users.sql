-- Listens with their user's name.
-- uses: clean_users
SELECT * FROM listens LEFT JOIN clean_users USING (user_id)
