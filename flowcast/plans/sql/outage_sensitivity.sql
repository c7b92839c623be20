WITH variants AS (
    SELECT target_id, label_minute, monitor_id, by_class,
           [if(neighbours[(slot - 1) % 5 + 1] = monitor_id, 60, speed) FOR speed, slot IN features] AS silenced
    FROM examples
    JOIN served_models USING (target_id)
    JOIN (SELECT *, unnest(list_distinct(neighbours)) AS monitor_id FROM usable_targets) USING (target_id)
    WHERE label_minute BETWEEN TIMESTAMP '2024-05-15 18:03:00' AND TIMESTAMP '2024-05-15 19:30:00'
), rescored AS (
    SELECT target_id, label_minute, monitor_id, list_position(margins, list_max(margins)) - 1 AS silenced_class
    FROM (SELECT *, [list_dot_product(w, silenced) FOR w IN by_class] AS margins FROM variants)
)
SELECT target_id, monitor_id, count(*) AS examples,
       count_if(silenced_class <> forecast_class)::BIGINT AS changed_forecasts,
       count_if(label <= 3 AND forecast_class <= 3 AND silenced_class > 3)::BIGINT AS hidden_jams
FROM rescored
JOIN scored_examples USING (target_id, label_minute)
GROUP BY target_id, monitor_id
