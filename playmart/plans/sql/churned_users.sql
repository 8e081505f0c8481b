WITH c AS (
    SELECT user_id, min(ts) AS churn_ts FROM page_view_events
    WHERE user_id IS NOT NULL AND page = 'Cancellation Confirmation' GROUP BY user_id
), lv AS (
    SELECT c.user_id, max(p.level) AS churn_level FROM c JOIN page_view_events p
      ON p.user_id = c.user_id AND p.ts = c.churn_ts AND p.page = 'Cancellation Confirmation' GROUP BY c.user_id
)
SELECT c.user_id, c.churn_ts, lv.churn_level,
       (SELECT count(*) FROM listen_events l WHERE l.user_id = c.user_id AND l.ts < c.churn_ts) AS plays_before,
       (SELECT count(DISTINCT CAST(p.ts AT TIME ZONE 'UTC' AS DATE)) FROM page_view_events p
         WHERE p.user_id = c.user_id AND p.ts < c.churn_ts) AS active_days
FROM c JOIN lv USING (user_id)
