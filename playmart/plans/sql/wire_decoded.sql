-- Broker records with their JSON values checked; j is the value when it is a JSON object.
WITH r AS (
    SELECT topic, topic_partition, topic_offset, msg_ts, value, decode(value) AS txt FROM wire_messages
), o AS (
    SELECT *, coalesce(json_type(TRY_CAST(txt AS JSON)) = 'OBJECT', false) AS is_obj FROM r
), p AS (
    SELECT *, CASE WHEN is_obj THEN TRY_CAST(txt AS JSON) END AS j FROM o
)
SELECT *,
    CASE WHEN json_type(j, '$."ts"') IN ('BIGINT', 'UBIGINT')
              AND abs(TRY_CAST(json_extract_string(j, '$."ts"') AS HUGEINT)) <= 9223372036854775
         THEN make_timestamp(CAST(json_extract_string(j, '$."ts"') AS BIGINT) * 1000) END AS ts_naive
FROM p
