SELECT monitor_id, strftime(time_bucket(INTERVAL 15 MINUTE, cell_minute), '%H%M') AS quarter_start,
       count(DISTINCT cell_minute::DATE) AS days, count(*) AS cells, sum(speed_sum) / sum(car_count) AS mean_speed,
       median(speed) AS median_speed, avg((speed < 40)::INTEGER) AS congested_share
FROM cells
GROUP BY ALL
