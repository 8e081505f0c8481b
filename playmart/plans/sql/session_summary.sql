SELECT session_id, max(user_id) AS user_id, min(ts) AS start_ts, max(ts) AS end_ts,
       CAST(epoch_ms(max(ts)) - epoch_ms(min(ts)) AS BIGINT) AS length_ms,
       count(*) AS page_views, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT page) AS distinct_pages
FROM page_view_events WHERE session_id IS NOT NULL GROUP BY session_id
