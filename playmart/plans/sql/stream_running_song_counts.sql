-- uses: listen_records
SELECT artist, song, count(*) AS plays FROM listen_records
WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY artist, song
