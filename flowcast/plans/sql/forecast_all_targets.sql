WITH vectors AS (
    SELECT target_id, list(coalesce(speed, 60) ORDER BY slot) AS features
    FROM slots s
    LEFT JOIN cells c ON c.monitor_id = s.monitor_id AND cell_minute = TIMESTAMP '2024-05-15 19:30:00' - to_minutes(age)
    GROUP BY target_id
)
SELECT target_id, model_path, list_position(margins, list_max(margins)) - 1 AS forecast_class,
       CASE WHEN model_path IS NULL THEN 'no_model' WHEN forecast_class > 3 THEN 'clear' ELSE 'congested' END AS status
FROM (
    SELECT *, [list_dot_product(w, features) FOR w IN by_class] AS margins
    FROM vectors
    LEFT JOIN served_models USING (target_id)
)
