-- The last well-formed write per monitor and minute.
SELECT *
FROM well_formed_writes
QUALIFY row_number() OVER (PARTITION BY monitor_id, cell_minute ORDER BY write_id DESC) = 1
