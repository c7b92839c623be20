WITH merged AS (
    SELECT monitor_id, cell_minute, coalesce(r.speed, c.speed) AS speed, r.speed AS replayed_speed
    FROM cells c
    FULL JOIN (SELECT monitor_id, cell_minute - INTERVAL 1 HOUR AS cell_minute, speed FROM arrival_cells) r
        USING (monitor_id, cell_minute)
), vectors AS (
    SELECT request_id, target_id, request_minute + INTERVAL 61 MINUTE AS forecast_minute,
           count(replayed_speed)::INTEGER AS replayed_features, list(coalesce(speed, 60) ORDER BY slot) AS features
    FROM (SELECT *, request_minute - to_minutes(age) AS cell_minute FROM timed_requests JOIN slots USING (target_id))
    LEFT JOIN merged USING (monitor_id, cell_minute)
    WHERE request_minute IS NOT NULL
    GROUP BY request_id, target_id, request_minute
)
SELECT request_id, target_id, forecast_minute, replayed_features,
       list_position(margins, list_max(margins)) - 1 AS forecast_class,
       if(forecast_class > 3, 'clear', 'congested') AS status
FROM (
    SELECT *, [list_dot_product(w, features) FOR w IN by_class] AS margins
    FROM vectors JOIN served_models USING (target_id)
)
