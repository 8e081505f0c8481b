SELECT 'listen_events' AS table_name, column_name, (SELECT count(*) FROM listen_events) AS rows, nulls,
       CASE WHEN (SELECT count(*) FROM listen_events) > 0 THEN nulls / (SELECT count(*) FROM listen_events) ELSE 0.0 END AS null_share
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM listen_events) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'page_view_events', column_name, (SELECT count(*) FROM page_view_events), nulls,
       CASE WHEN (SELECT count(*) FROM page_view_events) > 0 THEN nulls / (SELECT count(*) FROM page_view_events) ELSE 0.0 END
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM page_view_events) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'auth_events', column_name, (SELECT count(*) FROM auth_events), nulls,
       CASE WHEN (SELECT count(*) FROM auth_events) > 0 THEN nulls / (SELECT count(*) FROM auth_events) ELSE 0.0 END
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM auth_events) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
