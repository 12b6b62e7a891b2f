-- The bounds and size of each session.
-- uses: listening_sessions
SELECT user_id, session_start, session_end, play_count FROM listening_sessions
