WITH old_cells AS (
    SELECT * FROM well_formed_writes WHERE written_at < TIMESTAMP '2024-05-15 23:00:00'
    QUALIFY row_number() OVER (PARTITION BY monitor_id, cell_minute ORDER BY write_id DESC) = 1
), old_examples AS (
    SELECT target_id, own.cell_minute AS label_minute, own.speed_class AS old_label,
           list(coalesce(c.speed, 60) ORDER BY slot) AS old_features
    FROM slots s
    JOIN old_cells own ON own.monitor_id = target_id
    LEFT JOIN old_cells c ON c.monitor_id = s.monitor_id AND c.cell_minute = own.cell_minute - to_minutes(age + 1)
    GROUP BY ALL
)
SELECT target_id, label_minute, if(old_label IS NULL, 'inserted', 'updated') AS action, label,
       features[1] AS x0, features[2] AS x1, features[3] AS x2, features[4] AS x3, features[5] AS x4,
       features[6] AS x5, features[7] AS x6, features[8] AS x7, features[9] AS x8, features[10] AS x9,
       features[11] AS x10, features[12] AS x11, features[13] AS x12, features[14] AS x13, features[15] AS x14
FROM examples
LEFT JOIN old_examples USING (target_id, label_minute)
WHERE label IS DISTINCT FROM old_label OR features <> old_features
