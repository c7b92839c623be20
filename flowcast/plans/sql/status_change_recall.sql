SELECT target_id, if(label > 3, 'clear', 'congested') AS new_status, count(*) AS changes,
       count_if((forecast_class > 3) = (label > 3))::BIGINT AS foreseen, foreseen / changes AS recall
FROM scored_examples
JOIN (SELECT monitor_id AS target_id, cell_minute + INTERVAL 1 MINUTE AS label_minute, speed_class AS was FROM cells)
    USING (target_id, label_minute)
WHERE (was > 3) <> (label > 3) AND label_minute > published_at
GROUP BY target_id, new_status
