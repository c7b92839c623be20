SELECT target_id, cell_minute, count(*)::INTEGER AS reporting, count(*) FILTER (speed < 40)::INTEGER AS congested,
       sum(speed_sum) / sum(car_count) AS mean_speed, first(monitor_id ORDER BY speed, first_pos) AS slowest_monitor
FROM (SELECT target_id, monitor_id, min(pos) AS first_pos FROM slots GROUP BY ALL)
JOIN cells USING (monitor_id)
GROUP BY ALL
