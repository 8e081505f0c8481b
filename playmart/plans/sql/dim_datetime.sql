WITH bounds AS (
    SELECT min(date_trunc('hour', ts)) AS lo, max(date_trunc('hour', ts)) AS hi FROM listen_events
), hours AS (
    SELECT unnest(range(CAST(epoch(lo) AS BIGINT), CAST(epoch(hi) AS BIGINT) + 1, 3600)) AS s FROM bounds
)
SELECT s AS date_key, to_timestamp(s) AS date,
       CAST(dayofweek(to_timestamp(s)) AS INTEGER) AS day_of_week,
       CAST(dayofmonth(to_timestamp(s)) AS INTEGER) AS day_of_month,
       CAST(weekofyear(to_timestamp(s)) AS INTEGER) AS week_of_year,
       CAST(month(to_timestamp(s)) AS INTEGER) AS month,
       CAST(year(to_timestamp(s)) AS INTEGER) AS year,
       dayofweek(to_timestamp(s)) IN (0, 6) AS weekend_flag
FROM hours
