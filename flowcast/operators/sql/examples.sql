-- One example per cell of a usable target.
SELECT s.target_id, own.cell_minute AS label_minute, own.speed AS label_speed, own.speed_class AS label,
       list(c.speed ORDER BY slot) AS observed,
       list(coalesce(c.speed, 60) ORDER BY slot) AS features,
       coalesce(max(c.speed_class) FILTER (slot = 10 + self_pos), 6) AS guess
FROM slots s
JOIN cells own ON own.monitor_id = s.target_id
LEFT JOIN cells c ON c.monitor_id = s.monitor_id AND c.cell_minute = own.cell_minute - to_minutes(age + 1)
GROUP BY s.target_id, own.cell_minute, own.speed, own.speed_class
