SELECT monitor_id, cell_minute,
       coalesce(r.speed_sum, s.speed_sum) AS speed_sum, coalesce(r.car_count, s.car_count) AS car_count,
       CASE WHEN s.car_count IS NULL THEN 'inserted' WHEN r.car_count IS NULL THEN 'kept' ELSE 'replaced' END AS action
FROM cells s
FULL JOIN arrival_cells r USING (monitor_id, cell_minute)
