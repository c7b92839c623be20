-- Targets that list five ids, their own exactly once.
SELECT target_id, neighbours, list_position(neighbours, target_id) - 1 AS self_pos
FROM monitor_relations
WHERE len(neighbours) = 5 AND list_count(neighbours) = 5 AND len([id FOR id IN neighbours IF id = target_id]) = 1
