-- The files that each delivery announces.
-- uses: announcements
SELECT * EXCLUDE (sent_at) FROM announcements
