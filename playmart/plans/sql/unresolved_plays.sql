-- uses: fact_streams
SELECT d.dimension, d.unresolved, t.total_plays,
       CASE WHEN t.total_plays > 0 THEN d.unresolved / t.total_plays ELSE 0.0 END AS unresolved_share
FROM (SELECT count(*) AS total_plays FROM fact_streams) t,
     (SELECT 'user' AS dimension, count(*) FILTER (WHERE user_key IS NULL) AS unresolved FROM fact_streams
      UNION ALL SELECT 'artist', count(*) FILTER (WHERE artist_key IS NULL) FROM fact_streams
      UNION ALL SELECT 'song', count(*) FILTER (WHERE song_key IS NULL) FROM fact_streams
      UNION ALL SELECT 'location', count(*) FILTER (WHERE location_key IS NULL) FROM fact_streams
      UNION ALL SELECT 'date', count(*) FILTER (WHERE date_key IS NULL) FROM fact_streams) d
