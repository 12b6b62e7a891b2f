-- Streaming the files gives what upserting them in order gives.
-- uses: serving_upsert
SELECT * FROM serving_upsert
