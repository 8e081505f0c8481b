-- uses: wide_streams
WITH cells AS (
    SELECT d.day_of_week, h.hour FROM range(7) d(day_of_week), range(24) h(hour)
), c AS (
    SELECT day_of_week, hour(date_hour) AS hour, count(*) AS plays FROM wide_streams GROUP BY 1, 2
)
SELECT CAST(cells.day_of_week AS INTEGER) AS day_of_week, CAST(cells.hour AS INTEGER) AS hour,
       coalesce(c.plays, 0) AS plays,
       CASE WHEN sum(coalesce(c.plays, 0)) OVER () > 0
            THEN coalesce(c.plays, 0) / sum(coalesce(c.plays, 0)) OVER () ELSE 0.0 END AS share
FROM cells LEFT JOIN c ON cells.day_of_week = c.day_of_week AND cells.hour = c.hour
