-- Accounts with ten tracks or more whose sets overlap by at least 3/10, by brute force.
-- uses: heard_tracks
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_tracks,
       count(*) / (a.tracks + b.tracks - count(*)) AS jaccard
FROM heard_tracks a JOIN heard_tracks b USING (track_id)
WHERE a.user_id < b.user_id AND a.tracks >= 10 AND b.tracks >= 10
GROUP BY a.user_id, b.user_id, a.tracks, b.tracks
HAVING 10 * count(*) >= 3 * (a.tracks + b.tracks - count(*))
