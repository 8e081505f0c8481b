-- uses: listen_records
SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AT TIME ZONE 'UTC' AS window_start,
       to_timestamp(floor(epoch(ts) / 300) * 300 + 300) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS plays
FROM listen_records WHERE ts IS NOT NULL GROUP BY 1, 2
