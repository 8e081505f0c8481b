WITH plays AS (
    SELECT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS play_date, artist, song, duration FROM listen_events
), dates AS (
    SELECT CAST(unnest(generate_series(min(play_date), max(play_date), INTERVAL 1 DAY)) AS DATE) AS as_of_date FROM plays
)
SELECT user_id, as_of_date, count(*) AS plays, count(DISTINCT play_date) AS active_days,
       count(DISTINCT (artist, song)) FILTER (artist IS NOT NULL AND song IS NOT NULL) AS distinct_songs, count(DISTINCT artist) AS distinct_artists,
       coalesce(sum(duration), 0) AS listened_seconds, as_of_date - max(play_date) AS days_since_play
FROM plays JOIN dates ON play_date BETWEEN as_of_date - 6 AND as_of_date
WHERE user_id IS NOT NULL
GROUP BY user_id, as_of_date
