WITH wanted AS (
    SELECT *, unnest([TIMESTAMP '2024-05-16 00:30:00' - to_minutes(back) FOR back IN range(88)]) AS label_minute
    FROM slots
), built AS (
    SELECT target_id, label_minute, own.speed_class AS label, list(coalesce(c.speed, 60) ORDER BY slot) AS features
    FROM wanted s
    JOIN cells own ON own.monitor_id = target_id AND own.cell_minute = DATE '2024-05-16' + label_minute::TIME
    LEFT JOIN cells c ON c.monitor_id = s.monitor_id
        AND c.cell_minute = DATE '2024-05-16' + (label_minute - to_minutes(age + 1))::TIME
    GROUP BY ALL
)
SELECT target_id, label_minute, label,
       features[1] AS x0, features[2] AS x1, features[3] AS x2, features[4] AS x3, features[5] AS x4,
       features[6] AS x5, features[7] AS x6, features[8] AS x7, features[9] AS x8, features[10] AS x9,
       features[11] AS x10, features[12] AS x11, features[13] AS x12, features[14] AS x13, features[15] AS x14
FROM built
