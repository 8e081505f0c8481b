-- uses: dim_songs, dim_artists, dim_users, dim_location, fact_streams
WITH bounds AS (
    SELECT min(date_trunc('hour', ts)) AS lo, max(date_trunc('hour', ts)) AS hi FROM listen_events
)
SELECT 'dim_songs' AS object_name, (SELECT count(*) FROM dim_songs) AS rows
UNION ALL SELECT 'dim_artists', (SELECT count(*) FROM dim_artists)
UNION ALL SELECT 'dim_users', (SELECT count(*) FROM dim_users)
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location)
UNION ALL SELECT 'dim_datetime', (SELECT CAST(epoch(hi) - epoch(lo) AS BIGINT) // 3600 + 1 FROM bounds)
UNION ALL SELECT 'fact_streams', (SELECT count(*) FROM fact_streams)
UNION ALL SELECT 'wide_streams', (SELECT count(*) FROM fact_streams WHERE user_key IS NOT NULL
    AND artist_key IS NOT NULL AND song_key IS NOT NULL AND location_key IS NOT NULL)
