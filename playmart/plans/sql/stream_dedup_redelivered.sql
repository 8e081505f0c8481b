SELECT topic, min(topic_partition) AS topic_partition, arg_min(topic_offset, (topic_partition, topic_offset)) AS topic_offset,
       arg_min(msg_ts, (topic_partition, topic_offset)) AS msg_ts, decode(value) AS value_text, count(*) AS copies
FROM wire_messages WHERE value IS NOT NULL GROUP BY topic, value
