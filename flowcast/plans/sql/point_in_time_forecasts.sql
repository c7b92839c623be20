WITH visible AS (
    SELECT request_id, target_id, asked_at, slot, arg_max(speed, write_id) AS speed
    FROM timed_requests
    JOIN slots s USING (target_id)
    LEFT JOIN well_formed_writes w ON w.monitor_id = s.monitor_id
        AND cell_minute = request_minute - to_minutes(age) AND written_at <= asked_at
    WHERE asked_at IS NOT NULL
    GROUP BY ALL
), vectors AS (
    SELECT request_id, target_id, asked_at, count(speed)::INTEGER AS real_features,
           list(coalesce(speed, 60) ORDER BY slot) AS features
    FROM visible
    GROUP BY ALL
), with_path AS (
    SELECT v.*, model_path
    FROM vectors v
    LEFT JOIN model_registry e ON e.target_id = v.target_id AND epoch_us(published_at) <= epoch_us(asked_at)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY publish_id DESC) = 1
)
SELECT request_id, target_id, model_path, real_features,
       list_position(margins, list_max(margins)) - 1 AS forecast_class
FROM (
    SELECT *, [list_dot_product(w, features) FOR w IN by_class] AS margins
    FROM with_path LEFT JOIN usable_models USING (model_path)
)
