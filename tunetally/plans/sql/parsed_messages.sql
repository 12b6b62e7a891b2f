-- Each delivery with its list of records and, if its body is bad, the reason.
WITH parsed AS (
    SELECT *, if(json_valid(body), body, 'null')::JSON AS document FROM queue_messages
), listed AS (
    SELECT *, json_type(document, '$.Records') AS kind,
           json_extract(document, '$.Records[*]') AS records
    FROM parsed
)
SELECT message_id, sent_at, body, records,
       CASE WHEN json_type(document) <> 'OBJECT' THEN 'not_json_object'
            WHEN kind NOT IN ('NULL', 'ARRAY') THEN 'bad_records'
            WHEN len(records) > len(list_filter(records, lambda r:
                     json_type(r, '$.s3.bucket.name') = 'VARCHAR'
                     AND json_type(r, '$.s3.object.key') = 'VARCHAR')) THEN 'bad_records'
       END AS reason
FROM listed
