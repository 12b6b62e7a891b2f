-- The final ledger of the ingest workflow.
-- uses: validate_files, scan_listen_files, ingested_listens, ingested_kpis
SELECT bucket, object_key, 'published' AS status,
       (SELECT count(*) FROM scan_listen_files WHERE object_key = v.object_key) AS listen_rows,
       (SELECT count(*) FROM ingested_listens WHERE object_key = v.object_key) AS enriched_rows,
       (SELECT count(*) FROM ingested_kpis
        WHERE object_key = v.object_key AND rank = 1) AS genre_items,
       (SELECT count(*) FROM ingested_kpis WHERE object_key = v.object_key) AS song_items
FROM validate_files v WHERE validated
UNION ALL
SELECT bucket, object_key, 'rejected', NULL, NULL, NULL, NULL
FROM validate_files WHERE NOT validated
