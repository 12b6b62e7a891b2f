-- Artists with everyone they can reach through joint tracks.
WITH RECURSIVE credits AS (
    SELECT * FROM (SELECT DISTINCT artists, trim(unnest(string_split(artists, ';')), ' ') AS artist
                   FROM songs)
    WHERE artist <> ''
), links AS (
    SELECT DISTINCT a.artist, b.artist AS other FROM credits a JOIN credits b USING (artists)
), reached AS (
    SELECT artist, other FROM links
    UNION
    SELECT r.artist, l.other FROM reached r JOIN links l ON l.artist = r.other
)
SELECT artist, min(other) AS group_artist, count(*) AS group_size,
       (SELECT count(*) - 1 FROM links WHERE artist = r.artist) AS partner_count
FROM reached r GROUP BY artist
