-- The listens in the landing area.
-- uses: landed_records
SELECT * EXCLUDE (record_no, raw_line, complete) FROM landed_records
