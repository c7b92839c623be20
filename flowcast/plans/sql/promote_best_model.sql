WITH named AS (
    SELECT target_id, model_path, max(publish_id) AS publish_id FROM model_registry GROUP BY ALL
), judged AS (
    SELECT target_id, model_path, publish_id, count(*) AS cases,
           count(*) FILTER (list_position(margins, list_max(margins)) - 1 = label) AS correct
    FROM (
        SELECT *, [list_dot_product(w, features) FOR w IN by_class] AS margins
        FROM examples JOIN named USING (target_id) JOIN usable_models USING (model_path)
        WHERE label_minute BETWEEN TIMESTAMP '2024-05-15 23:03:00' AND TIMESTAMP '2024-05-16 00:30:00'
    )
    GROUP BY ALL
)
SELECT target_id, count(*) OVER (PARTITION BY target_id) AS candidates, cases AS examples, j.model_path AS best_path,
       correct / cases AS accuracy, j.model_path IS DISTINCT FROM e.model_path AS promoted
FROM judged j
JOIN latest_entries e USING (target_id)
QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY correct DESC, publish_id DESC) = 1
