-- uses: clean_songs
SELECT md5('S' || strlen(song_id) || ':' || song_id) AS song_key, song_id, artist_name, duration, key,
       key_confidence, loudness, song_hotness, tempo, title, year
FROM (
    SELECT song_id, clean_artist AS artist_name, CAST(duration AS DOUBLE) AS duration, CAST(key AS INTEGER) AS key,
           key_confidence, loudness, song_hotttnesss AS song_hotness, tempo, title, CAST(year AS INTEGER) AS year
    FROM clean_songs
    UNION ALL
    SELECT 'NNNNNNNNNNNNNNNNNNN', 'NA', 0.0, -1, -1.0, -1.0, -1.0, -1.0, 'NA', 0
)
