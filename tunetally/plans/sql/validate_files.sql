-- The verdict on each announced file.
-- uses: announcements, landing_headers
SELECT bucket, object_key, coalesce(missing = [], false) AS validated,
       CASE WHEN header IS NULL THEN 'unreadable'
            WHEN missing <> [] THEN 'missing: ' || array_to_string(missing, ', ') END AS reason
FROM (SELECT DISTINCT bucket, object_key FROM announcements)
LEFT JOIN landing_headers USING (bucket, object_key)
