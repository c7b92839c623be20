WITH counts AS (SELECT target_id, count(DISTINCT publish_id) AS entries FROM model_registry GROUP BY ALL)
SELECT target_id, coalesce(entries, 0) AS publications, e.model_path, published_at,
       CASE WHEN entries IS NULL THEN 'unpublished'
            WHEN s.model_path IS NULL THEN 'missing'
            WHEN u.model_path IS NULL THEN 'broken' ELSE 'ready' END AS state
FROM (SELECT target_id FROM model_registry UNION SELECT target_id FROM monitor_relations)
LEFT JOIN counts USING (target_id)
LEFT JOIN latest_entries e USING (target_id)
LEFT JOIN saved_models s ON s.model_path = e.model_path
LEFT JOIN usable_models u ON u.model_path = e.model_path
