SELECT target_id, pos, age + 1 AS lag_minutes, s.monitor_id, count(c.speed) AS pairs,
       CASE WHEN count(DISTINCT c.speed) > 1 AND count(DISTINCT own.speed) FILTER (c.speed IS NOT NULL) > 1
            THEN corr(own.speed, c.speed) END AS correlation
FROM slots s
LEFT JOIN cells own ON own.monitor_id = s.target_id
LEFT JOIN cells c ON c.monitor_id = s.monitor_id AND c.cell_minute = own.cell_minute - to_minutes(age + 1)
GROUP BY ALL
