WITH RECURSIVE listed AS (
    SELECT target_id AS a, unnest(list_append(coalesce(neighbours, []), target_id)) AS b FROM monitor_relations
), links AS (
    SELECT a, b FROM listed WHERE b IS NOT NULL UNION SELECT b, a FROM listed WHERE b IS NOT NULL
), reached(monitor_id, other) AS (
    SELECT a, a FROM links UNION SELECT monitor_id, b FROM reached JOIN links ON a = other
)
SELECT monitor_id, min(other) AS network_id, count(*) AS monitors, count(target_id) AS targets
FROM reached
LEFT JOIN monitor_relations ON target_id = other
GROUP BY ALL
