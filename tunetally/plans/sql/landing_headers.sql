-- Each landed file with its header and the required names that this lacks.
-- uses: csv_lines
SELECT f.bucket, f.object_key, f.modified_at, h.fields AS header,
       list_filter(['user_id', 'track_id', 'listen_time'],
                   lambda name: h.fields IS NULL OR NOT list_contains(h.fields, name)) AS missing
FROM landing_files f
LEFT JOIN csv_lines h ON h.kind = 'listens' AND h.object_key = f.object_key AND h.record_no = 0
