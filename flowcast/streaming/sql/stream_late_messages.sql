SELECT monitor_id, date_trunc('minute', sent_at) + INTERVAL 1 MINUTE AS cell_minute,
       sum(if(late, 0, speed))::BIGINT AS speed_sum, count(*) FILTER (NOT late) AS car_count,
       count(*) FILTER (late) AS late_count
FROM (SELECT *, logged_at > sent_at + INTERVAL 2 MINUTE AS late FROM readings)
WHERE sent_at <= logged_at + INTERVAL 2 MINUTE
GROUP BY ALL
