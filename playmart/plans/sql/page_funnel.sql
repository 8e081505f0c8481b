WITH p AS (SELECT user_id, ts, page FROM page_view_events WHERE user_id IS NOT NULL),
s1 AS (SELECT user_id, min(ts) AS at FROM p WHERE page = 'Home' GROUP BY user_id),
s2 AS (SELECT p.user_id, min(p.ts) AS at FROM p JOIN s1 USING (user_id) WHERE p.page = 'NextSong' AND p.ts >= s1.at GROUP BY p.user_id),
s3 AS (SELECT p.user_id, min(p.ts) AS at FROM p JOIN s2 USING (user_id) WHERE p.page = 'Upgrade' AND p.ts >= s2.at GROUP BY p.user_id),
s4 AS (SELECT p.user_id, min(p.ts) AS at FROM p JOIN s3 USING (user_id) WHERE p.page = 'Submit Upgrade' AND p.ts >= s3.at GROUP BY p.user_id)
SELECT 1 AS step, 'Home' AS page, (SELECT count(*) FROM s1) AS users
UNION ALL SELECT 2, 'NextSong', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'Upgrade', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'Submit Upgrade', (SELECT count(*) FROM s4)
