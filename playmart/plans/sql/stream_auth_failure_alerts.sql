SELECT user_id, to_timestamp(floor(epoch(ts) / 600) * 600) AT TIME ZONE 'UTC' AS window_start,
       to_timestamp(floor(epoch(ts) / 600) * 600 + 600) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS failures
FROM auth_events WHERE user_id IS NOT NULL AND success = false
GROUP BY 1, 2, 3 HAVING count(*) >= 3
