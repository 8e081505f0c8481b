SELECT CASE WHEN user_agent IS NULL THEN 'Unknown'
            WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'iPad') THEN 'iOS'
            WHEN contains(user_agent, 'Android') THEN 'Android'
            WHEN contains(user_agent, 'CrOS') THEN 'ChromeOS'
            WHEN contains(user_agent, 'Windows') THEN 'Windows'
            WHEN contains(user_agent, 'Macintosh') THEN 'macOS'
            WHEN contains(user_agent, 'Linux') THEN 'Linux'
            ELSE 'Other' END AS platform,
       count(*) AS plays, count(DISTINCT user_id) AS users
FROM listen_events GROUP BY 1
