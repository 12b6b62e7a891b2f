-- The ten tracks whose audiences overlap most with each track's, by brute force.
-- uses: heard_tracks
WITH pairs AS (
    SELECT a.track_id, b.track_id AS similar_track_id, count(*) AS shared_listeners,
           count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM heard_tracks a JOIN heard_tracks b USING (user_id) WHERE a.track_id <> b.track_id
    GROUP BY a.track_id, b.track_id, a.audience, b.audience HAVING count(*) >= 2
)
SELECT track_id,
       row_number() OVER (PARTITION BY track_id ORDER BY jaccard DESC, similar_track_id)::INTEGER
           AS rank,
       similar_track_id, shared_listeners, jaccard
FROM pairs QUALIFY rank <= 10
