SELECT monitor_id, cell_minute, strftime(cell_minute, '%Y%m%d') AS cell_date, speed_sum, car_count, write_id, versions
FROM cells
JOIN (
    SELECT monitor_id, cell_minute, count(DISTINCT write_id) AS versions FROM well_formed_writes GROUP BY ALL
) USING (monitor_id, cell_minute)
