-- uses: wide_streams
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS play_date, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM wide_streams GROUP BY 1
