-- uses: wide_streams
SELECT g.grain, date_trunc(g.grain, w.timestamp) AS period_start,
       count(DISTINCT w.user_id) AS users, count(*) AS plays
FROM wide_streams w, (VALUES ('hour'), ('day'), ('week'), ('month')) g(grain)
GROUP BY 1, 2
