SELECT monitor_id, cell_minute, speed_sum, car_count
FROM arrival_cells
WHERE cell_minute <= (SELECT max(logged_at) - INTERVAL 10 SECOND FROM readings)
