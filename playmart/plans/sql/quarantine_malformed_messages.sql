-- uses: wire_decoded
SELECT topic, topic_partition, topic_offset, msg_ts, txt AS raw_value,
       CASE WHEN NOT is_obj THEN 'not_json' ELSE 'no_ts' END AS reason
FROM wire_decoded
WHERE topic IN ('listen_events', 'page_view_events', 'auth_events') AND (NOT is_obj OR ts_naive IS NULL)
