-- The fate of each announced or landed file.
-- uses: announcements
SELECT bucket, object_key,
       CASE WHEN announced IS NULL THEN 'waiting'
            WHEN content IS NULL THEN 'skipped' ELSE 'archived' END AS status,
       if(status = 'archived', 'archived/' || object_key, NULL) AS archive_key,
       if(status = 'archived', strlen(content), NULL) AS size_bytes
FROM (SELECT DISTINCT bucket, object_key, true AS announced FROM announcements)
FULL JOIN landing_files USING (bucket, object_key)
