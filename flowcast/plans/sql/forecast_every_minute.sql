WITH ticks AS (
    SELECT DISTINCT target_id, cell_minute AS tick FROM slots JOIN cells USING (monitor_id)
), vectors AS (
    SELECT target_id, tick, list(coalesce(speed, 60) ORDER BY slot) AS features
    FROM ticks
    JOIN slots s USING (target_id)
    LEFT JOIN cells c ON c.monitor_id = s.monitor_id AND cell_minute = tick - to_minutes(age)
    GROUP BY ALL
)
SELECT target_id, tick + INTERVAL 1 MINUTE AS forecast_minute,
       list_position(margins, list_max(margins)) - 1 AS forecast_class,
       1 / list_sum([exp(margin - list_max(margins)) FOR margin IN margins]) AS probability,
       if(forecast_class > 3, 'clear', 'congested') AS status
FROM (
    SELECT *, [list_dot_product(w, features) FOR w IN by_class] AS margins
    FROM vectors
    JOIN served_models USING (target_id)
)
