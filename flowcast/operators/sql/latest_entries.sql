-- Each target's last registry entry.
SELECT target_id, model_path, make_timestamp(epoch_us(published_at)) AS published_at
FROM model_registry
QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY publish_id DESC) = 1
