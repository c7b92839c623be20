SELECT monitor_id, cell_minute, speed, speed_class, if(speed_class > 3, 'clear', 'congested') AS status
FROM cells
