-- The typed records of the listen files that have a valid header.
-- uses: csv_records
WITH named AS (
    SELECT object_key, record_no, raw_line, len(fields) = len(header) AS complete,
           nullif(fields[list_position(header, 'user_id')], '') AS user_id,
           nullif(fields[list_position(header, 'track_id')], '') AS track_id,
           fields[list_position(header, 'listen_time')] AS listen_time,
           nullif(fields[list_position(header, 'device')], '') AS device,
           nullif(fields[list_position(header, 'playlist')], '') AS playlist,
           nullif(fields[list_position(header, 'app_version')], '') AS app_version
    FROM csv_records
    WHERE kind = 'listens' AND list_has_all(header, ['user_id', 'track_id', 'listen_time'])
), parts AS (
    SELECT *, regexp_extract(
        listen_time,
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
        || '(?:Z|([+-])([01]\d):([0-5]\d))?)?$',
        ['date', 'clock', 'sign', 'hours', 'minutes']) AS part
    FROM named
)
SELECT * EXCLUDE (part) REPLACE (
    try_cast(trim(part.date || ' ' || part.clock) AS TIMESTAMP)
    - to_minutes(coalesce(try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT), 0)
                 * if(part.sign = '-', -1, 1)) AS listen_time)
FROM parts
