-- uses: wire_decoded
-- Listen-topic records whose value is a JSON object, with the decoded fields the live metrics use.
SELECT topic_partition, topic_offset, ts_naive AS ts,
       CASE WHEN json_type(j, '$."userId"') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(j, '$."userId"') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(json_extract_string(j, '$."userId"') AS BIGINT) END AS user_id,
       json_extract_string(j, '$."artist"') AS artist,
       json_extract_string(j, '$."song"') AS song
FROM wire_decoded WHERE topic = 'listen_events' AND is_obj
