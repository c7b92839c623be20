SELECT a.target_id, count(*) AS requests,
       count(*) FILTER (a.forecast_class <> b.forecast_class) AS order_changes,
       count(*) FILTER ((a.forecast_class > 3) <> (b.forecast_class > 3)) AS status_changes,
       count(*) FILTER (a.forecast_class <> c.forecast_class) AS day_changes
FROM request_classes a
JOIN request_classes b USING (request_id)
JOIN request_classes c USING (request_id)
WHERE a.layout = 'training' AND b.layout = 'reversed' AND c.layout = 'same_day'
GROUP BY ALL
