SELECT monitor_id, cell_minute - INTERVAL 1 MINUTE AS window_start, cell_minute AS window_end, speed_sum, car_count,
       speed, if(speed < 40, 'congested', 'clear') AS status
FROM arrival_cells
