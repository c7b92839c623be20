SELECT target_id, pos, strftime(cell_minute, '%H%M') AS cell_field, monitor_id, speed_sum, car_count
FROM slots
JOIN cells USING (monitor_id)
WHERE age = 0 AND cell_minute::DATE = DATE '2024-05-14'
