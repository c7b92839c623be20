SELECT m.target_id, model_path, count(label) AS examples, count(*) FILTER (forecast_class = label) AS correct,
       avg((forecast_class = label)::INTEGER) AS accuracy, avg((guess = label)::INTEGER) AS baseline_accuracy
FROM served_models m
LEFT JOIN scored_examples e ON e.target_id = m.target_id AND label_minute > m.published_at
GROUP BY ALL
