WITH fresh AS (
    SELECT DISTINCT request_time, target_id, forecast_class || '.0' AS fresh_text
    FROM request_classes
    WHERE layout = 'training'
)
SELECT request_time, target_id, coalesce(fresh_text, class_text) AS class_text,
       CASE WHEN s.target_id IS NULL THEN 'inserted' WHEN fresh_text IS NULL THEN 'kept' ELSE 'replaced' END AS action
FROM stored_forecasts s
FULL JOIN fresh USING (request_time, target_id)
