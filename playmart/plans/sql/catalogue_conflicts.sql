-- uses: clean_songs
SELECT 'duplicate_song' AS kind, clean_artist || ' / ' || title AS subject,
       list_sort(list_distinct(list(song_id))) AS members, count(*) AS songs
FROM clean_songs WHERE clean_artist IS NOT NULL AND title IS NOT NULL
GROUP BY clean_artist, title HAVING count(*) >= 2
UNION ALL
SELECT 'merged_artist_names', clean_artist, list_sort(list_distinct(list(artist_name))), count(*)
FROM clean_songs WHERE clean_artist IS NOT NULL
GROUP BY clean_artist HAVING count(DISTINCT artist_name) >= 2
UNION ALL
SELECT 'shared_artist_id', artist_id, list_sort(list_distinct(list(clean_artist))), count(*)
FROM clean_songs WHERE artist_id IS NOT NULL AND clean_artist IS NOT NULL
GROUP BY artist_id HAVING count(DISTINCT clean_artist) >= 2
