SELECT monitor_id, date_trunc('minute', sent_at) + INTERVAL 1 MINUTE AS cell_minute,
       sum(speed)::BIGINT AS speed_sum, count(*) AS car_count,
       count(*) FILTER (date_trunc('minute', sent_at) <> date_trunc('minute', logged_at)) AS moved
FROM (SELECT DISTINCT * FROM readings WHERE sent_at IS NOT NULL)
GROUP BY ALL
