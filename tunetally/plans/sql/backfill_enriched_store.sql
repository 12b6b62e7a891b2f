-- Size and match coverage of each day of the enriched history.
-- uses: enriched_days
SELECT day, count(*) AS row_count,
       (SELECT count(*) FROM listens l
        WHERE l.listen_time::DATE IS NOT DISTINCT FROM e.day) AS source_rows,
       count(DISTINCT file_no) AS file_count,
       count(*) FILTER ((track_id IN (SELECT track_id FROM songs)) IS NOT TRUE)
           AS unmatched_track_rows,
       count(*) FILTER ((user_id IN (SELECT user_id FROM users)) IS NOT TRUE)
           AS unmatched_user_rows
FROM enriched_days e GROUP BY day
