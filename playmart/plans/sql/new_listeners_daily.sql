WITH d AS (
    SELECT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS play_date, count(*) AS n
    FROM listen_events WHERE user_id IS NOT NULL GROUP BY 1, 2
), f AS (SELECT user_id, min(play_date) AS play_date FROM d GROUP BY user_id)
SELECT d.play_date, count(*) AS new_listeners, sum(d.n) AS plays
FROM d JOIN f USING (user_id, play_date) GROUP BY d.play_date
