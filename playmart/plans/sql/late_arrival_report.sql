-- uses: wire_decoded
SELECT topic, CAST(ts_naive AS DATE) AS event_date, count(*) AS records,
       count(*) FILTER (WHERE CAST(msg_ts AT TIME ZONE 'UTC' AS DATE) > CAST(ts_naive AS DATE)) AS late_records,
       max(epoch_ms(msg_ts) - epoch_ms(ts_naive)) AS max_delay_ms
FROM wire_decoded WHERE ts_naive IS NOT NULL
GROUP BY 1, 2
