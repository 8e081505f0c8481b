SELECT page, method, status, count(*) AS requests, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS page_share
FROM page_view_events GROUP BY page, method, status
