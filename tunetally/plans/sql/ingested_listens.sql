-- The enriched listens of the files that are announced and valid.
-- uses: enriched_landing, validate_files
SELECT *, listen_time::DATE AS day FROM enriched_landing
WHERE object_key IN (SELECT object_key FROM validate_files WHERE validated)
