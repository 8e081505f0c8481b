WITH w AS (
    SELECT l.user_id, floor(epoch(l.ts) / 900) * 900 - k.k * 900 AS start_s
    FROM listen_events l, (VALUES (0), (1), (2), (3)) k(k)
)
SELECT to_timestamp(start_s) AT TIME ZONE 'UTC' AS window_start,
       to_timestamp(start_s + 3600) AT TIME ZONE 'UTC' AS window_end,
       count(DISTINCT user_id) AS users, count(*) AS plays
FROM w GROUP BY start_s
