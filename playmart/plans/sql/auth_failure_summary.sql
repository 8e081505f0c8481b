SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS attempt_date, count(*) AS attempts,
       count(*) FILTER (WHERE success) AS successes, count(*) FILTER (WHERE NOT success) AS failures,
       count(*) FILTER (WHERE success) / count(*) AS success_rate,
       count(DISTINCT user_id) FILTER (WHERE NOT success) AS failing_users
FROM auth_events GROUP BY 1
