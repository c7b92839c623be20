-- The vector of each request with a valid time and a usable target, in four layouts.
UNPIVOT (
    SELECT request_id, request_time, target_id,
           list(coalesce(c.speed, 60) ORDER BY slot) AS training,
           list(coalesce(c.speed, 60) ORDER BY age, pos) AS reversed,
           list(coalesce(d.speed, 60) ORDER BY slot) AS same_day,
           list(coalesce(d.speed, 60) ORDER BY age, pos) AS serving
    FROM (SELECT *, request_minute - to_minutes(age) AS wanted FROM timed_requests JOIN slots USING (target_id)) s
    LEFT JOIN cells c ON c.monitor_id = s.monitor_id AND c.cell_minute = wanted
    LEFT JOIN cells d ON d.monitor_id = s.monitor_id AND d.cell_minute = request_minute::DATE + wanted::TIME
    WHERE request_minute IS NOT NULL
    GROUP BY request_id, request_time, target_id
) ON training, reversed, same_day, serving INTO NAME layout VALUE features
