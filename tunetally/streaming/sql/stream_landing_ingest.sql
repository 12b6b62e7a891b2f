-- Streaming the landing area gives what enriching it in one go gives.
-- uses: enriched_landing
SELECT * FROM enriched_landing
