-- uses: dim_users, artist_groups, clean_songs, location_places
WITH song_pick AS (
    SELECT clean_artist, title, min(song_id) AS song_id FROM clean_songs
    WHERE artist_name IS NOT NULL AND title IS NOT NULL GROUP BY clean_artist, title
), l AS (
    SELECT *, replace(replace(artist, '"', ''), '\\', '') AS clean_artist,
           CAST(ts AT TIME ZONE 'UTC' AS DATE) AS play_date,
           CAST(epoch(date_trunc('hour', ts)) AS BIGINT) AS hour_key
    FROM listen_events
)
SELECT u.user_key, a.artist_key,
       CASE WHEN sp.song_id IS NOT NULL THEN md5('S' || strlen(sp.song_id) || ':' || sp.song_id) END AS song_key,
       CASE WHEN l.hour_key BETWEEN 1696118400 AND 1735603200 THEN l.hour_key END AS date_key,
       p.location_key, l.ts
FROM l
LEFT JOIN dim_users u ON l.user_id = u.user_id AND u.row_activation_date <= l.play_date AND l.play_date < u.row_expiration_date
LEFT JOIN artist_groups a ON l.clean_artist = a.name
LEFT JOIN song_pick sp ON l.clean_artist = sp.clean_artist AND l.song = sp.title
LEFT JOIN location_places p ON l.city = p.city AND l.state = p.state_code
      AND round(l.lat, 6) = p.latitude AND round(l.lon, 6) = p.longitude
