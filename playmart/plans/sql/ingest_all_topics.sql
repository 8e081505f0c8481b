-- uses: wire_decoded
SELECT topic, count(*) AS rows_written, count(*) FILTER (WHERE NOT is_obj AND txt IS NOT NULL) AS corrupt_rows
FROM wire_decoded WHERE topic IN ('listen_events', 'page_view_events', 'auth_events') GROUP BY topic
