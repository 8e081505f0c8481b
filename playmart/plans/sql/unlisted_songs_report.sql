-- uses: clean_songs
WITH played AS (
    SELECT replace(replace(artist, '"', ''), '\\', '') AS artist, song, count(*) AS plays, count(DISTINCT user_id) AS users
    FROM listen_events WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2
)
SELECT artist, song, plays, users,
       (SELECT min(song_id) FROM clean_songs
        WHERE trim(lower(clean_artist), ' ') = trim(lower(artist), ' ') AND trim(lower(title), ' ') = trim(lower(song), ' ')) AS suggested_song_id
FROM played WHERE NOT EXISTS (SELECT 1 FROM clean_songs WHERE clean_artist = artist AND title = song)
