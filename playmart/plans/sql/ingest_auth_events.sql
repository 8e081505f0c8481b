-- uses: wire_decoded
SELECT ts_naive AS ts,
       CASE WHEN json_type(j, '$."sessionId"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$."sessionId"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(j, '$."sessionId"') AS INTEGER) END AS session_id,
       CASE WHEN json_type(j, '$."itemInSession"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$."itemInSession"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(j, '$."itemInSession"') AS INTEGER) END AS item_in_session,
       CASE WHEN json_type(j, '$."userId"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$."userId"') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract_string(j, '$."userId"') AS BIGINT) END AS user_id,
       json_extract_string(j, '$."firstName"') AS first_name,
       json_extract_string(j, '$."lastName"') AS last_name,
       json_extract_string(j, '$."gender"') AS gender,
       CASE WHEN json_type(j, '$."registration"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$."registration"') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract_string(j, '$."registration"') AS BIGINT) END AS registration,
       json_extract_string(j, '$."level"') AS level,
       json_extract_string(j, '$."userAgent"') AS user_agent,
       json_extract_string(j, '$."city"') AS city,
       json_extract_string(j, '$."state"') AS state,
       CASE WHEN json_type(j, '$."zip"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$."zip"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(j, '$."zip"') AS INTEGER) END AS zip,
       CASE WHEN json_type(j, '$."lat"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(json_extract_string(j, '$."lat"') AS DOUBLE)) THEN CAST(json_extract_string(j, '$."lat"') AS DOUBLE) END AS lat,
       CASE WHEN json_type(j, '$."lon"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(json_extract_string(j, '$."lon"') AS DOUBLE)) THEN CAST(json_extract_string(j, '$."lon"') AS DOUBLE) END AS lon,
       CASE WHEN json_type(j, '$."success"') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$."success"') AS BOOLEAN) END AS success,
       CAST(year(ts_naive) AS INTEGER) AS year,
       CAST(month(ts_naive) AS INTEGER) AS month,
       CAST(day(ts_naive) AS INTEGER) AS day,
       CAST(hour(ts_naive) AS INTEGER) AS hour,
       CASE WHEN NOT is_obj THEN txt END AS corrupt_record
FROM wire_decoded WHERE topic = 'auth_events'
