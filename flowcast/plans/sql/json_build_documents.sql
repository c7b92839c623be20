WITH per_minute AS (
    SELECT monitor_no, date_trunc('minute', make_timestamp(epoch_us(read_at))) AS tick, count(*) AS measured,
           string_agg(speed, ',' ORDER BY read_at, reading_id) AS speeds
    FROM (SELECT DISTINCT * FROM speed_readings)
    WHERE monitor_no IS NOT NULL AND speed IS NOT NULL AND read_at IS NOT NULL
    GROUP BY ALL
)
SELECT monitor_no, time_bucket(INTERVAL 15 MINUTE, tick) AS period_start, sum(measured)::BIGINT AS readings,
       '{' || string_agg(printf('"%s":[%s]', strftime(tick, '%H%M'), speeds), ',' ORDER BY tick) || '}' AS document
FROM per_minute
GROUP BY ALL
