-- uses: user_versions
SELECT md5('S' || strlen(CAST(user_id AS VARCHAR)) || ':' || CAST(user_id AS VARCHAR)
           || 'S10:' || CAST(row_activation_date AS VARCHAR)
           || 'S' || strlen(CAST(version AS VARCHAR)) || ':' || CAST(version AS VARCHAR)) AS user_key,
       CAST(user_id AS BIGINT) AS user_id, first_name, last_name, gender, level, CAST(registration AS BIGINT) AS registration,
       row_activation_date, row_expiration_date, CAST(current_row AS INTEGER) AS current_row
FROM user_versions
