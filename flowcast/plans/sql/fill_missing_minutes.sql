WITH spine AS (
    SELECT monitor_id, unnest(generate_series(min(cell_minute), max(cell_minute), INTERVAL 1 MINUTE)) AS tick
    FROM cells
    GROUP BY monitor_id, cell_minute::DATE
)
SELECT s.monitor_id, tick AS cell_minute, if(tick = c.cell_minute, speed, 60) AS default_speed, speed AS carried_speed,
       date_diff('minute', c.cell_minute, tick)::INTEGER AS age_minutes
FROM spine s
ASOF JOIN cells c ON c.monitor_id = s.monitor_id AND tick >= c.cell_minute
