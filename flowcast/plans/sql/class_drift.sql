WITH periods AS (
    SELECT monitor_id,
           coalesce(list(speed_class) FILTER (cell_minute < TIMESTAMP '2024-05-15 00:00:00'), []) AS earlier,
           coalesce(list(speed_class) FILTER (cell_minute >= TIMESTAMP '2024-05-15 00:00:00'), []) AS recent
    FROM cells
    GROUP BY ALL
)
SELECT monitor_id, len(earlier) AS earlier_cells, len(recent) AS recent_cells,
       list_sum([abs(len([x FOR x IN earlier IF x = c]) / nullif(len(earlier), 0)
                     - len([x FOR x IN recent IF x = c]) / nullif(len(recent), 0)) FOR c IN range(11)]) / 2 AS drift
FROM periods
