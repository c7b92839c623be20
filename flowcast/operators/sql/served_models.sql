-- The current model of each usable target that has one.
SELECT target_id, model_path, published_at, by_class
FROM usable_targets
JOIN latest_entries USING (target_id)
JOIN usable_models USING (model_path)
