SELECT strftime(cell_minute, '%Y%m%d_') || monitor_id AS cell_key, strftime(cell_minute, '%H%M') AS cell_field,
       speed_sum || '_' || car_count AS cell_value
FROM arrival_cells
