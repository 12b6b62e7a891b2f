-- Each listener's plays, cut at pauses of more than 30 minutes.
-- uses: plays
WITH marked AS (
    SELECT *, if(listen_time <= lag(listen_time) OVER in_order + INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM plays WINDOW in_order AS (PARTITION BY user_id ORDER BY listen_time, track_id)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY listen_time, track_id)::BIGINT
                  AS session_no
    FROM marked
)
SELECT user_id, session_no, min(listen_time) AS session_start, max(listen_time) AS session_end,
       first(track_id ORDER BY listen_time, track_id) AS first_track,
       last(track_id ORDER BY listen_time, track_id) AS last_track,
       count(*) AS play_count, count(DISTINCT track_id) AS track_count
FROM numbered GROUP BY ALL
