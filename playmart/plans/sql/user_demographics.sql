-- uses: wide_streams
SELECT gender, level, state, count(DISTINCT user_id) AS users, count(*) AS plays
FROM wide_streams GROUP BY gender, level, state
