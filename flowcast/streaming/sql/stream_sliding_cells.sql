SELECT monitor_id, arrival_minute + to_minutes(later) AS window_end,
       sum(speed)::BIGINT AS speed_sum, count(*) AS car_count
FROM (SELECT *, unnest(range(5)) AS later FROM readings)
GROUP BY ALL
