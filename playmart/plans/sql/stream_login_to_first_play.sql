WITH logins AS (
    SELECT session_id, min(ts) AS login_ts FROM auth_events WHERE success AND session_id IS NOT NULL GROUP BY session_id
)
SELECT session_id, login_ts, min(ts) AS first_play_ts, (epoch_us(min(ts)) - epoch_us(login_ts)) // 1000 AS wait_ms
FROM logins JOIN listen_events USING (session_id)
WHERE ts >= login_ts
GROUP BY session_id, login_ts
