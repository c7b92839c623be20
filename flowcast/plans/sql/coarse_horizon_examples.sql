WITH buckets AS (
    SELECT monitor_id, time_bucket(INTERVAL 5 MINUTE, cell_minute + INTERVAL 4 MINUTE) AS bucket,
           (sum(speed_sum)::BIGINT::FLOAT / sum(car_count)::BIGINT::FLOAT)::DOUBLE AS speed
    FROM cells
    GROUP BY ALL
), built AS (
    SELECT target_id, own.bucket AS label_minute, least(greatest(floor(own.speed / 10), 0), 10)::INTEGER AS label,
           list(coalesce(b.speed, 60) ORDER BY slot) AS features
    FROM slots s
    JOIN buckets own ON own.monitor_id = target_id
    LEFT JOIN buckets b ON b.monitor_id = s.monitor_id AND b.bucket = own.bucket - to_minutes(15 + 5 * age)
    GROUP BY ALL
)
SELECT target_id, label_minute, label,
       features[1] AS x0, features[2] AS x1, features[3] AS x2, features[4] AS x3, features[5] AS x4,
       features[6] AS x5, features[7] AS x6, features[8] AS x7, features[9] AS x8, features[10] AS x9,
       features[11] AS x10, features[12] AS x11, features[13] AS x12, features[14] AS x13, features[15] AS x14
FROM built
