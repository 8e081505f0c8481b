-- uses: wide_streams
SELECT location_key, city, state, latitude, longitude, count(*) AS plays, count(DISTINCT user_id) AS users
FROM wide_streams GROUP BY location_key, city, state, latitude, longitude
