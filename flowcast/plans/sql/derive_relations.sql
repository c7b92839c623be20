WITH known AS (
    SELECT DISTINCT monitor_id, TRY_CAST(monitor_id AS BIGINT) AS number
    FROM well_formed_writes
    WHERE regexp_full_match(monitor_id, '[0-9]{1,18}') AND printf('%04d', number) = monitor_id
)
SELECT t.monitor_id AS target_id, (n.number - t.number + 2)::INTEGER AS pos, n.monitor_id
FROM known t
JOIN known n ON n.number BETWEEN t.number - 2 AND t.number + 2
QUALIFY count(*) OVER (PARTITION BY t.number) = 5
