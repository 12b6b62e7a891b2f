-- Each record with the header of its file.
-- uses: csv_lines
SELECT r.*, h.fields AS header
FROM csv_lines r JOIN csv_lines h USING (kind, object_key)
WHERE h.record_no = 0 AND r.record_no > 0
