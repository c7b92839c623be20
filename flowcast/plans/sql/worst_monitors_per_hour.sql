SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start
                          ORDER BY congested_minutes DESC, delayed_cars DESC, monitor_id)::INTEGER AS place,
       monitor_id, congested_minutes, delayed_cars
FROM (
    SELECT date_trunc('hour', cell_minute) AS hour_start, monitor_id, count(*) AS congested_minutes,
           sum(car_count)::BIGINT AS delayed_cars
    FROM cells
    WHERE speed < 40
    GROUP BY ALL
)
QUALIFY place <= 10
