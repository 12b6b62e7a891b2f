-- Ids of listens that the song or user table lacks.
WITH used AS (
    SELECT 'songs' AS dimension, track_id AS id, listen_time FROM listens
    UNION ALL
    SELECT 'users', user_id, listen_time FROM listens
), listed AS (
    SELECT 'songs' AS dimension, track_id AS id FROM songs UNION SELECT 'users', user_id FROM users
), spellings AS (
    SELECT id, translate(ltrim(trim(id, ' '), '0'),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (SELECT id FROM used UNION SELECT id FROM listed)
), suggestions AS (
    SELECT dimension, loose, min(id) AS near_match
    FROM listed JOIN spellings USING (id) GROUP BY ALL
)
SELECT dimension, id AS unmatched_id, count(*) AS listen_rows, min(listen_time) AS first_listen,
       max(listen_time) AS last_listen, near_match
FROM used
ANTI JOIN listed USING (dimension, id)
LEFT JOIN spellings USING (id)
LEFT JOIN suggestions USING (dimension, loose)
GROUP BY ALL
