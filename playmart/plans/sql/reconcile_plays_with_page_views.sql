WITH l AS (
    SELECT DISTINCT session_id, item_in_session, ts FROM listen_events
), v AS (
    SELECT DISTINCT session_id, item_in_session, ts FROM page_view_events WHERE page = 'NextSong'
), agreed AS (
    SELECT DISTINCT l.session_id, l.item_in_session, l.ts
    FROM listen_events l JOIN page_view_events v
      ON l.ts = v.ts AND v.page = 'NextSong' AND l.session_id IS NOT DISTINCT FROM v.session_id
     AND l.item_in_session IS NOT DISTINCT FROM v.item_in_session AND l.user_id IS NOT DISTINCT FROM v.user_id
     AND l.level IS NOT DISTINCT FROM v.level AND l.state IS NOT DISTINCT FROM v.state AND l.artist IS NOT DISTINCT FROM v.artist
     AND l.song IS NOT DISTINCT FROM v.song AND l.duration IS NOT DISTINCT FROM v.duration
), found AS (
    SELECT ts, 1 AS both_sides, 0 AS listen, 0 AS view FROM (SELECT * FROM l INTERSECT SELECT * FROM v)
    UNION ALL SELECT ts, 0, 1, 0 FROM (SELECT * FROM l EXCEPT SELECT * FROM v)
    UNION ALL SELECT ts, 0, 0, 1 FROM (SELECT * FROM v EXCEPT SELECT * FROM l)
), days AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, sum(both_sides) AS matched, sum(listen) AS only_listens, sum(view) AS only_page_views
    FROM found GROUP BY 1
)
SELECT event_date, matched, only_listens, only_page_views, matched - coalesce(n, 0) AS conflicting
FROM days LEFT JOIN (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS n FROM agreed GROUP BY 1) USING (event_date)
