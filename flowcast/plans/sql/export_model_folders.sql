SELECT target_id, model_path,
       if(regexp_full_match(target_id, '[0-9]{1,100}'), target_id, 'x' || sha256(target_id))
           || strftime(make_timestamp(epoch_us(saved_at)), '_%Y%m%d%H%M%S') AS folder_name,
       num_features, num_classes, weights, 0::DOUBLE AS intercept
FROM latest_entries
JOIN usable_models USING (model_path)
JOIN saved_models USING (model_path)
