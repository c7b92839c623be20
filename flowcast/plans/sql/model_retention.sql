SELECT model_path, count(DISTINCT publish_id) AS publications,
       make_timestamp(epoch_us(max(published_at))) AS last_published_at,
       CASE WHEN min(place) = 1 THEN 'current' WHEN min(place) = 2 THEN 'previous'
            WHEN min(place) > 2 THEN 'superseded' ELSE 'orphan' END AS state
FROM saved_models
LEFT JOIN (
    SELECT *, dense_rank() OVER (PARTITION BY target_id ORDER BY publish_id DESC) AS place FROM model_registry
) USING (model_path)
GROUP BY ALL
