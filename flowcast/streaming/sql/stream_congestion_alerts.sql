SELECT monitor_id, cell_minute, if(speed < 40, 'congested', 'clear') AS status, speed,
       date_diff('minute', lag(cell_minute) OVER (PARTITION BY monitor_id ORDER BY cell_minute), cell_minute)
           AS minutes_since_last
FROM (
    SELECT * FROM arrival_cells
    QUALIFY (speed < 40) <> lag(speed < 40, 1, false) OVER (PARTITION BY monitor_id ORDER BY cell_minute)
)
