-- uses: user_versions
WITH p AS (
    SELECT user_id, row_activation_date AS change_date, level AS to_level,
           lag(level) OVER (PARTITION BY user_id ORDER BY version) AS from_level
    FROM user_versions
), c AS (
    SELECT * FROM p WHERE (from_level = 'free' AND to_level = 'paid') OR (from_level = 'paid' AND to_level = 'free')
)
SELECT change_date,
       count(*) FILTER (WHERE from_level = 'free') AS upgrades,
       count(*) FILTER (WHERE from_level = 'paid') AS downgrades,
       count(DISTINCT user_id) AS users_converting
FROM c GROUP BY change_date
