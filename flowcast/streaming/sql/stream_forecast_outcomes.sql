SELECT request_time, target_id, forecast_class, speed_class AS actual_class, forecast_class = speed_class AS hit
FROM stored_forecasts
JOIN cells ON monitor_id = target_id AND cell_minute = request_minute + INTERVAL 1 MINUTE
WHERE forecast_class IS NOT NULL
