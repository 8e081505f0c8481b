WITH u AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS view_date, level, user_id,
           count(*) FILTER (WHERE page = 'Roll Advert') AS ads, count(*) FILTER (WHERE page = 'NextSong') AS plays
    FROM page_view_events WHERE user_id IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2, 3
)
SELECT view_date, level, sum(ads) AS ads, count(*) FILTER (WHERE ads > 0) AS users_with_ads, sum(plays) AS plays,
       CASE WHEN sum(plays) > 0 THEN sum(ads) / sum(plays) END AS ads_per_play
FROM u GROUP BY 1, 2
