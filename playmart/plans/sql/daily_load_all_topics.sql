SELECT 'listen_events' AS topic, count(*) AS rows FROM listen_events
WHERE ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-02 00:00:00+00'
UNION ALL
SELECT 'page_view_events', count(*) FROM page_view_events
WHERE ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-02 00:00:00+00'
UNION ALL
SELECT 'auth_events', count(*) FROM auth_events
WHERE ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-02 00:00:00+00'
