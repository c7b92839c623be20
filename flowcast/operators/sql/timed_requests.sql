-- The distinct requests; asked_at and request_minute are null unless the time is valid.
SELECT DISTINCT request_id, request_time, target_id,
       CASE WHEN regexp_full_match(request_time, '(19[7-9]\d|20\d\d)-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(request_time, '%Y-%m-%d %H:%M:%S') END AS asked_at,
       date_trunc('minute', asked_at) AS request_minute
FROM forecast_requests
