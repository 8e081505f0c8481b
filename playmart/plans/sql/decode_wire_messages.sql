-- uses: wire_decoded
SELECT topic, topic_partition, topic_offset, msg_ts,
       CASE WHEN topic IN ('listen_events', 'page_view_events', 'auth_events') THEN ts_naive END AS ts,
       CASE WHEN topic IN ('listen_events', 'page_view_events', 'auth_events')
             AND json_type(j, '$."userId"') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(j, '$."userId"') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(json_extract_string(j, '$."userId"') AS BIGINT) END AS user_id,
       CASE WHEN topic NOT IN ('listen_events', 'page_view_events', 'auth_events') THEN NULL
            WHEN json_type(j, '$."sessionId"') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(j, '$."sessionId"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(j, '$."sessionId"') AS INTEGER)
            WHEN topic = 'listen_events' AND json_type(j, '$."sessionid"') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(j, '$."sessionid"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(j, '$."sessionid"') AS INTEGER) END AS session_id,
       CASE WHEN topic IN ('listen_events', 'page_view_events', 'auth_events')
             AND json_type(j, '$."itemInSession"') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(j, '$."itemInSession"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(j, '$."itemInSession"') AS INTEGER) END AS item_in_session,
       CASE WHEN topic IN ('listen_events', 'page_view_events', 'auth_events') THEN json_extract_string(j, '$."level"') END AS level,
       CASE WHEN topic = 'page_view_events' THEN json_extract_string(j, '$."page"') END AS page,
       topic IN ('listen_events', 'page_view_events', 'auth_events') AND NOT is_obj AS is_corrupt
FROM wire_decoded
