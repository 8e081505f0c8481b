-- uses: wide_streams
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_name) AS INTEGER) AS position, artist_name, plays, listeners
FROM (SELECT artist_name, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM wide_streams GROUP BY artist_name)
ORDER BY plays DESC, artist_name
LIMIT 10
