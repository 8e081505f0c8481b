-- uses: wide_streams
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_name, song_name) AS INTEGER) AS position,
       artist_name, song_name, plays
FROM (SELECT artist_name, song_name, count(*) AS plays FROM wide_streams GROUP BY artist_name, song_name)
ORDER BY plays DESC, artist_name, song_name
LIMIT 10
