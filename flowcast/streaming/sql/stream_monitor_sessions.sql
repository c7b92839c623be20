WITH marked AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY monitor_id ORDER BY logged_at) + INTERVAL 5 MINUTE AS opens
    FROM readings
)
SELECT monitor_id, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS messages,
       sum(speed)::BIGINT AS speed_sum
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY monitor_id ORDER BY logged_at) AS session_no FROM marked)
GROUP BY monitor_id, session_no
