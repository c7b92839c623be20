SELECT target_id, request_minute::DATE AS request_date, count(*) AS forecasts, count(speed_class) AS judged,
       count(*) FILTER (forecast_class = speed_class) AS class_hits,
       count(*) FILTER (forecast_class > 3 AND speed_class <= 3) AS missed_jams,
       count(*) FILTER (forecast_class <= 3 AND speed_class > 3) AS false_alarms,
       avg(abs(forecast_class - speed_class)) AS mean_class_error
FROM stored_forecasts
LEFT JOIN cells ON monitor_id = target_id AND cell_minute = request_minute + INTERVAL 1 MINUTE
WHERE request_minute IS NOT NULL AND forecast_class IS NOT NULL
GROUP BY ALL
