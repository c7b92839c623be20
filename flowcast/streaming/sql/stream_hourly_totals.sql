SELECT monitor_id, date_trunc('hour', cell_minute) AS hour_start, count(*) AS cells,
       sum(speed_sum)::BIGINT AS speed_sum, sum(car_count)::BIGINT AS car_count,
       count(*) FILTER (versions > 1) AS rewritten_cells
FROM cells
JOIN (
    SELECT monitor_id, cell_minute, count(DISTINCT write_id) AS versions FROM well_formed_writes GROUP BY ALL
) USING (monitor_id, cell_minute)
GROUP BY monitor_id, hour_start
