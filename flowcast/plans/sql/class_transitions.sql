SELECT *, transitions / sum(transitions) OVER (PARTITION BY monitor_id, from_class) AS share,
       row_number() OVER (PARTITION BY monitor_id, from_class ORDER BY transitions DESC, to_class) = 1 AS likeliest
FROM (
    SELECT a.monitor_id, a.speed_class AS from_class, b.speed_class AS to_class, count(*) AS transitions
    FROM cells a
    JOIN cells b ON b.monitor_id = a.monitor_id AND b.cell_minute = a.cell_minute + INTERVAL 1 MINUTE
    GROUP BY ALL
)
