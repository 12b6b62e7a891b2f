-- The full weekly chart of artists.
WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS credited
    FROM (SELECT DISTINCT track_id, trim(unnest(string_split(artists, ';')), ' ') AS name
          FROM songs)
    WHERE name <> ''
), weekly AS (
    SELECT date_trunc('week', listen_time)::DATE AS week_start, coalesce(name, 'Unknown') AS artist,
           count(*) AS play_count, fsum(1 / coalesce(credited, 1)) AS split_plays,
           count(DISTINCT user_id) AS unique_listeners, count(DISTINCT track_id) AS track_count
    FROM listens LEFT JOIN credits USING (track_id) WHERE listen_time IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, artist)::INTEGER
              AS rank
FROM weekly
