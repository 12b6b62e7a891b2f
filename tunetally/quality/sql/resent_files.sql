-- Pairs of files in which the earlier has at least half of the later one's plays.
WITH delivered AS (
    SELECT *, count(*) OVER (PARTITION BY file_no) AS size
    FROM (SELECT DISTINCT file_no, user_id, track_id, listen_time FROM listens
          WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL)
)
SELECT l.file_no, e.file_no AS earlier_file_no, count(*) AS shared_plays, l.size AS file_plays,
       e.size AS earlier_plays, count(*) = l.size AND count(*) = e.size AS identical
FROM delivered l JOIN delivered e USING (user_id, track_id, listen_time)
WHERE e.file_no < l.file_no
GROUP BY l.file_no, e.file_no, l.size, e.size
HAVING 2 * count(*) >= l.size
