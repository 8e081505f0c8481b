WITH w AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week
    FROM listen_events WHERE user_id IS NOT NULL
), u AS (
    SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY cohort_week
), grid AS (
    SELECT s.cohort_week, s.cohort_size, o.week_offset
    FROM sizes s, (SELECT max(week) AS last_week FROM w) m,
         LATERAL (SELECT range AS week_offset FROM range(0, CAST((m.last_week - s.cohort_week) / 7 AS BIGINT) + 1)) o
), act AS (
    SELECT u.cohort_week, CAST((w.week - u.cohort_week) / 7 AS BIGINT) AS week_offset, count(*) AS active_users
    FROM w JOIN u USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_week, CAST(g.week_offset AS INTEGER) AS week_offset, g.cohort_size,
       coalesce(a.active_users, 0) AS active_users, coalesce(a.active_users, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON g.cohort_week = a.cohort_week AND g.week_offset = a.week_offset
