SELECT monitor_id, min(cell_minute) AS start_minute, max(cell_minute) AS end_minute, count(*) AS minutes,
       sum(car_count)::BIGINT AS car_count, min(speed) AS lowest_speed
FROM (
    SELECT *, cell_minute - to_minutes(row_number() OVER (PARTITION BY monitor_id ORDER BY cell_minute)) AS episode
    FROM cells
    WHERE speed < 40
)
GROUP BY monitor_id, episode
