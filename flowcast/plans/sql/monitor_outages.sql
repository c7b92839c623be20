SELECT monitor_id, cell_minute AS last_seen, lead(cell_minute) OVER in_order AS next_seen,
       lead(active_no) OVER in_order - active_no - 1 AS missed_minutes
FROM (SELECT *, dense_rank() OVER (ORDER BY cell_minute) AS active_no FROM cells)
WINDOW in_order AS (PARTITION BY monitor_id ORDER BY cell_minute)
QUALIFY missed_minutes >= 10
