-- The enriched listens with their day.
-- uses: enrich_listens
SELECT *, listen_time::DATE AS day FROM enrich_listens
