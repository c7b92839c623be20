WITH wanted AS (
    SELECT *, unnest([TIMESTAMP '2024-05-16 00:30:00' - to_minutes(back) FOR back IN range(88)]) AS label_minute
    FROM slots
)
SELECT target_id, label_minute, strftime(label_minute, '%Y%m%d%H%M') AS minute_key,
       count(own.speed) > 0 AS has_label, count(c.speed)::INTEGER AS real_features
FROM wanted s
LEFT JOIN cells own ON own.monitor_id = target_id AND own.cell_minute = label_minute
LEFT JOIN cells c ON c.monitor_id = s.monitor_id AND c.cell_minute = label_minute - to_minutes(age + 1)
GROUP BY ALL
