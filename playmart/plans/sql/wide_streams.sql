-- uses: fact_streams, dim_users, dim_artists, dim_songs, dim_location
SELECT u.user_key, u.first_name, u.last_name, u.gender, u.level, u.user_id, u.current_row AS current_user_row,
       a.artist_key, a.latitude AS artist_latitude, a.longitude AS artist_longitude, a.name AS artist_name,
       s.song_key, s.duration AS song_duration, s.tempo, s.title AS song_name,
       f.date_key, to_timestamp(f.date_key) AS date_hour,
       CAST(dayofmonth(to_timestamp(f.date_key)) AS INTEGER) AS day_of_month,
       CAST(dayofweek(to_timestamp(f.date_key)) AS INTEGER) AS day_of_week,
       loc.location_key, loc.city, loc.state_name AS state, loc.latitude, loc.longitude, f.ts AS timestamp
FROM fact_streams f
JOIN dim_users u ON f.user_key = u.user_key
JOIN dim_artists a ON f.artist_key = a.artist_key
JOIN dim_songs s ON f.song_key = s.song_key
JOIN dim_location loc ON f.location_key = loc.location_key
WHERE f.date_key IS NOT NULL
