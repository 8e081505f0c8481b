WITH days AS (SELECT CAST(d AS DATE) AS event_date FROM range(DATE '2024-02-20', DATE '2024-03-14', INTERVAL 1 DAY) t(d)),
c AS (
    SELECT 'listen_events' AS topic, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS n FROM listen_events GROUP BY 2
    UNION ALL SELECT 'page_view_events', CAST(ts AT TIME ZONE 'UTC' AS DATE), count(*) FROM page_view_events GROUP BY 2
    UNION ALL SELECT 'auth_events', CAST(ts AT TIME ZONE 'UTC' AS DATE), count(*) FROM auth_events GROUP BY 2
), topics AS (SELECT * FROM (VALUES ('listen_events'), ('page_view_events'), ('auth_events')) v(topic))
SELECT topics.topic, days.event_date, coalesce(c.n, 0) AS rows
FROM topics CROSS JOIN days LEFT JOIN c ON c.topic = topics.topic AND c.event_date = days.event_date
