SELECT topic, topic_partition, topic_offset, msg_ts, decode(value) AS value_text
FROM wire_messages
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY msg_ts, topic_partition, topic_offset) = 1
