SELECT user_id, count(*) AS plays, coalesce(sum(duration), 0.0) AS listened_seconds,
       count(DISTINCT (artist, song)) FILTER (WHERE artist IS NOT NULL AND song IS NOT NULL) AS distinct_songs,
       min(ts) AS first_play, max(ts) AS last_play
FROM listen_events WHERE user_id IS NOT NULL GROUP BY user_id
