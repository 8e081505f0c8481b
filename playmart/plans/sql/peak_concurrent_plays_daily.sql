WITH plays AS (
    SELECT epoch_us(ts) AS start_us, epoch_us(ts) + greatest(CAST(round(duration * 1000000) AS BIGINT), 1) AS end_us,
           CAST(ts AT TIME ZONE 'UTC' AS DATE) AS play_date
    FROM (SELECT DISTINCT * FROM listen_events) WHERE duration > 0 AND isfinite(duration)
), moments AS (
    SELECT DISTINCT play_date, start_us AS moment FROM plays
), running AS (
    SELECT m.play_date, moment, count(*) AS playing
    FROM moments m JOIN plays p ON p.start_us <= moment AND moment < p.end_us
    GROUP BY m.play_date, moment
)
SELECT play_date, playing AS peak_plays, make_timestamp(moment) AS peak_ts FROM running
QUALIFY row_number() OVER (PARTITION BY play_date ORDER BY playing DESC, moment) = 1
