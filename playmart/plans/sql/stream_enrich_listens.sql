-- uses: listen_records, clean_songs
WITH pick AS (
    SELECT clean_artist, title, min(song_id) AS song_id FROM clean_songs
    WHERE artist_name IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2
)
SELECT l.topic_partition, l.topic_offset, l.ts, l.user_id, l.artist, l.song, s.song_id,
       CAST(s.year AS INTEGER) AS year, s.tempo
FROM listen_records l
LEFT JOIN pick p ON replace(replace(l.artist, '"', ''), '\\', '') = p.clean_artist AND l.song = p.title
LEFT JOIN songs s ON s.song_id = p.song_id
