-- Skips and time heard per track.
-- uses: plays, track_lengths
SELECT track_id, count(*) AS play_count,
       count(*) FILTER (gap < 30000 AND gap < length) AS skip_count,
       skip_count / play_count AS skip_rate,
       sum(if(gap < length, gap, length))::BIGINT AS heard_ms, sum(length)::BIGINT AS catalog_ms
FROM (SELECT track_id, (epoch_us(next_time) - epoch_us(listen_time)) // 1000 AS gap FROM plays)
JOIN track_lengths USING (track_id) WHERE length > 0 GROUP BY track_id
