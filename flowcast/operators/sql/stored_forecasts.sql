-- The last write per forecast key; request_minute and forecast_class are null if unreadable.
SELECT request_time, target_id, class_text,
       CASE WHEN regexp_full_match(request_time, '(19[7-9]\d|20\d\d)-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN date_trunc('minute', try_strptime(request_time, '%Y-%m-%d %H:%M:%S')) END AS request_minute,
       CASE WHEN regexp_full_match(class_text, '(\d|10)\.0') THEN class_text::DOUBLE::INTEGER END AS forecast_class
FROM forecast_writes
QUALIFY row_number() OVER (PARTITION BY request_time, target_id ORDER BY write_id DESC) = 1
