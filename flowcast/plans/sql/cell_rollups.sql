SELECT monitor_id, grain, time_bucket(to_minutes(width), cell_minute) AS period_start,
       count(*) AS cells, sum(speed_sum)::BIGINT AS speed_sum, sum(car_count)::BIGINT AS car_count,
       sum(speed_sum) / sum(car_count) AS mean_speed, count(*) FILTER (speed_class <= 3) AS congested_cells
FROM (SELECT *, unnest(['quarter_hour', 'hour', 'day']) AS grain, unnest([15, 60, 1440]) AS width FROM cells)
GROUP BY monitor_id, grain, period_start
