-- Type-2 history straight from the definition: distinct tuples, one window per user.
WITH t AS (
    SELECT DISTINCT user_id, ts, first_name, last_name, gender, registration, level
    FROM listen_events WHERE user_id IS NOT NULL AND user_id <> 0
), o AS (
    SELECT *, row_number() OVER w AS rn,
           lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2, lag(gender) OVER w AS p3,
           lag(registration) OVER w AS p4, lag(level) OVER w AS p5
    FROM t
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, first_name NULLS LAST, last_name NULLS LAST,
                 gender NULLS LAST, registration NULLS LAST, level NULLS LAST)
), s AS (
    SELECT * FROM o
    WHERE rn = 1 OR p1 IS DISTINCT FROM first_name OR p2 IS DISTINCT FROM last_name
       OR p3 IS DISTINCT FROM gender OR p4 IS DISTINCT FROM registration OR p5 IS DISTINCT FROM level
), v AS (
    SELECT user_id, first_name, last_name, gender, level, registration,
           row_number() OVER w AS version,
           CAST(ts AT TIME ZONE 'UTC' AS DATE) AS row_activation_date,
           lead(CAST(ts AT TIME ZONE 'UTC' AS DATE)) OVER w AS next_start
    FROM s
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, first_name NULLS LAST, last_name NULLS LAST,
                 gender NULLS LAST, registration NULLS LAST, level NULLS LAST)
), flat AS (
    SELECT user_id, first_name, last_name, gender, level, registration, 1 AS version,
           CAST(first_ts AT TIME ZONE 'UTC' AS DATE) AS row_activation_date, NULL::DATE AS next_start
    FROM (
        SELECT *, min(ts) OVER (PARTITION BY user_id) AS first_ts,
               row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST,
                   last_name DESC NULLS LAST, first_name DESC NULLS LAST, gender DESC NULLS LAST,
                   registration DESC NULLS LAST) AS rn
        FROM listen_events WHERE user_id = 0
    ) WHERE rn = 1
)
SELECT user_id, first_name, last_name, gender, level, registration, version, row_activation_date,
       coalesce(next_start, DATE '9999-12-31') AS row_expiration_date,
       CASE WHEN next_start IS NULL THEN 1 ELSE 0 END AS current_row
FROM (SELECT * FROM v UNION ALL SELECT * FROM flat)
