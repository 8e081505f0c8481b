-- uses: wide_streams
SELECT state, position, artist_name, song_name, plays FROM (
    SELECT state, artist_name, song_name, plays,
           CAST(row_number() OVER (PARTITION BY state ORDER BY plays DESC, artist_name, song_name) AS INTEGER) AS position
    FROM (SELECT state, artist_name, song_name, count(*) AS plays FROM wide_streams GROUP BY ALL)
) WHERE position <= 3
