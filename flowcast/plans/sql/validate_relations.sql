WITH silent AS (
    SELECT target_id, count(DISTINCT monitor_id) AS monitors
    FROM (SELECT target_id, unnest(neighbours) AS monitor_id FROM monitor_relations)
    ANTI JOIN well_formed_writes USING (monitor_id)
    GROUP BY ALL
)
SELECT target_id,
       CASE WHEN neighbours IS NULL THEN 'no_list'
            WHEN len(neighbours) <> 5 THEN 'wrong_size'
            WHEN list_count(neighbours) < 5 THEN 'null_neighbour'
            WHEN NOT list_contains(neighbours, target_id) THEN 'self_missing'
            WHEN len([id FOR id IN neighbours IF id = target_id]) > 1 THEN 'self_repeated'
            ELSE 'usable' END AS verdict,
       list_position(neighbours, target_id) - 1 AS self_pos,
       coalesce(monitors, 0) AS silent_neighbours
FROM monitor_relations
LEFT JOIN silent USING (target_id)
