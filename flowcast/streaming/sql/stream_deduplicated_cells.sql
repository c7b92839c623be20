WITH vehicles AS (
    SELECT monitor_id, speed, sent_at AS seen_at, count(*) AS copies
    FROM readings WHERE sent_at IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT any_value(monitor_id), any_value(speed), any_value(logged_at), count(*)
    FROM readings WHERE sent_at IS NULL GROUP BY partition_no, offset_no
)
SELECT monitor_id, date_trunc('minute', seen_at) + INTERVAL 1 MINUTE AS cell_minute,
       sum(speed)::BIGINT AS speed_sum, count(*) AS car_count, sum(copies - 1)::BIGINT AS duplicates
FROM vehicles
GROUP BY ALL
