-- The five most frequent followers of each track.
-- uses: transitions
SELECT track_id,
       row_number() OVER (PARTITION BY track_id
                          ORDER BY transition_count DESC, next_track_id)::INTEGER AS rank,
       next_track_id, transition_count,
       transition_count / sum(transition_count) OVER (PARTITION BY track_id) AS probability
FROM transitions QUALIFY rank <= 5
