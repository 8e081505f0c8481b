-- uses: clean_songs
SELECT md5(CASE WHEN artist_id IS NULL THEN 'N' ELSE 'S' || strlen(artist_id) || ':' || artist_id END
           || 'S' || strlen(name) || ':' || name) AS artist_key,
       artist_id, latitude, longitude, location, name
FROM (
    SELECT clean_artist AS name, max(artist_id) AS artist_id, max(artist_latitude) AS latitude,
           max(artist_longitude) AS longitude, max(artist_location) AS location
    FROM clean_songs WHERE artist_name IS NOT NULL GROUP BY clean_artist
)
