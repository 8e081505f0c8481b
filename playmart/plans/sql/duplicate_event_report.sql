WITH r AS (
    SELECT 'listen_events' AS table_name, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS rows FROM listen_events GROUP BY 2
    UNION ALL SELECT 'page_view_events', CAST(ts AT TIME ZONE 'UTC' AS DATE), count(*) FROM page_view_events GROUP BY 2
    UNION ALL SELECT 'auth_events', CAST(ts AT TIME ZONE 'UTC' AS DATE), count(*) FROM auth_events GROUP BY 2
), d AS (
    SELECT 'listen_events' AS table_name, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM listen_events) GROUP BY 2
    UNION ALL SELECT 'page_view_events', CAST(ts AT TIME ZONE 'UTC' AS DATE), count(*) FROM (SELECT DISTINCT * FROM page_view_events) GROUP BY 2
    UNION ALL SELECT 'auth_events', CAST(ts AT TIME ZONE 'UTC' AS DATE), count(*) FROM (SELECT DISTINCT * FROM auth_events) GROUP BY 2
)
SELECT table_name, event_date, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM r JOIN d USING (table_name, event_date)
