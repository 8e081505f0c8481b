WITH p AS (
    SELECT user_id, ts, level, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev
    FROM listen_events WHERE user_id IS NOT NULL AND level IS NOT NULL
)
SELECT user_id, ts AS change_ts, prev AS from_level, level AS to_level FROM p
WHERE prev IS NOT NULL AND prev <> level
