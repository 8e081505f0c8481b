WITH plays AS (
    SELECT DISTINCT user_id, session_id, epoch_us(ts) AS start_us, epoch_us(ts) + CAST(round(duration * 1000000) AS BIGINT) AS end_us
    FROM listen_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND duration > 0 AND isfinite(duration)
), moments AS (
    SELECT user_id, start_us AS moment FROM plays UNION SELECT user_id, end_us FROM plays
), stretches AS (
    SELECT user_id, moment, lead(moment) OVER (PARTITION BY user_id ORDER BY moment) AS until FROM moments
), playing AS (
    SELECT s.user_id, moment, until, count(DISTINCT session_id) AS sessions
    FROM stretches s JOIN plays p ON p.user_id = s.user_id AND p.start_us <= moment AND moment < p.end_us
    GROUP BY ALL
)
SELECT user_id, sum(until - moment) / 1000000.0 AS shared_seconds, max(sessions) AS max_sessions, make_timestamp(min(moment)) AS first_shared_ts
FROM playing WHERE sessions >= 2 GROUP BY user_id
