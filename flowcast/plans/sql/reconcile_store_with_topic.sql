SELECT monitor_id,
       count(*) FILTER (s.speed_sum = t.speed_sum AND s.car_count = t.car_count) AS matching,
       count(*) FILTER (s.speed_sum <> t.speed_sum OR s.car_count <> t.car_count) AS differing,
       count(*) FILTER (t.car_count IS NULL) AS store_only,
       count(*) FILTER (s.car_count IS NULL) AS topic_only,
       (coalesce(sum(t.car_count), 0) - coalesce(sum(s.car_count), 0))::BIGINT AS car_gap
FROM cells s
FULL JOIN arrival_cells t USING (monitor_id, cell_minute)
WHERE cell_minute BETWEEN TIMESTAMP '2024-05-15 23:31:00' AND TIMESTAMP '2024-05-16 00:30:00'
GROUP BY ALL
