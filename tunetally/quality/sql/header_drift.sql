-- Each header layout with its files and records.
-- uses: landing_headers, csv_records
SELECT array_to_string(header, ',') AS layout, bool_and(missing = []) AS validated,
       count(*) AS file_count, coalesce(sum(records), 0)::BIGINT AS record_count,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM landing_headers
LEFT JOIN (SELECT object_key, count(*) AS records FROM csv_records
           WHERE kind = 'listens' GROUP BY ALL) USING (object_key)
GROUP BY ALL
