-- Cells counted from the topic by arrival time.
SELECT monitor_id, arrival_minute AS cell_minute, sum(speed)::BIGINT AS speed_sum, count(*) AS car_count,
       (sum(speed)::BIGINT::FLOAT / count(*)::FLOAT)::DOUBLE AS speed
FROM readings
GROUP BY monitor_id, arrival_minute
