SELECT r.request_id, r.request_time, r.target_id, forecast_class,
       CASE WHEN request_minute IS NULL THEN 'bad_time'
            WHEN t.target_id IS NULL THEN 'unknown_target'
            WHEN forecast_class IS NULL THEN 'no_model'
            WHEN forecast_class > 3 THEN 'clear' ELSE 'congested' END AS status
FROM timed_requests r
LEFT JOIN usable_targets t ON t.target_id = r.target_id
LEFT JOIN request_classes c ON c.request_id = r.request_id AND layout = 'serving'
