WITH final AS (
    SELECT monitor_id, make_timestamp(epoch_us(cell_minute)) AS cell_minute,
           arg_max(speed_sum, version_id) AS speed_sum, arg_max(car_count, version_id) AS car_count,
           count(DISTINCT version_id) AS versions
    FROM cell_versions
    WHERE monitor_id <> '' AND speed_sum IS NOT NULL AND car_count > 0 AND epoch_us(cell_minute) % 60000000 = 0
      AND year(make_timestamp(epoch_us(cell_minute))) BETWEEN 1970 AND 2099
    GROUP BY ALL
)
SELECT monitor_id, cell_minute, coalesce(f.speed_sum, c.speed_sum) AS speed_sum,
       coalesce(f.car_count, c.car_count) AS car_count, coalesce(versions, 0) AS versions
FROM cells c
FULL JOIN final f USING (monitor_id, cell_minute)
