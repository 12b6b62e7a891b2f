-- Twenty steps of PageRank over the transitions.
-- uses: transitions
WITH RECURSIVE nodes AS (
    SELECT track_id FROM transitions UNION SELECT next_track_id FROM transitions
), shares AS (
    SELECT *, transition_count / sum(transition_count) OVER (PARTITION BY track_id) AS share
    FROM transitions
), scores AS (
    SELECT 0 AS step, track_id, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT s.step + 1, s.track_id,
           (0.15 + 0.85 * sum(if(s.track_id IN (SELECT track_id FROM shares), 0, s.score)) OVER ())
               / count(*) OVER () + 0.85 * coalesce(received, 0)
    FROM scores s
    LEFT JOIN (SELECT next_track_id, sum(share * score) AS received
               FROM shares JOIN scores USING (track_id) GROUP BY ALL) r
        ON r.next_track_id = s.track_id
    WHERE s.step < 20
)
SELECT track_id, score FROM scores WHERE step = 20
