SELECT state, count(*) AS plays, count(DISTINCT user_id) AS users, count(DISTINCT city) AS cities
FROM listen_events l
WHERE NOT EXISTS (SELECT 1 FROM state_codes s WHERE regexp_replace(s.state_code, '^\s+|\s+$', '', 'g') = l.state)
GROUP BY state
