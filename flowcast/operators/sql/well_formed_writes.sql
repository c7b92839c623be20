-- The cell writes whose key, field and value can all be read.
SELECT *
FROM (
    SELECT write_id, make_timestamp(epoch_us(written_at)) AS written_at,
           cell_key[10:] AS monitor_id,
           try_strptime(cell_key[:8] || cell_field, '%Y%m%d%H%M') AS cell_minute,
           TRY_CAST(split_part(cell_value, '_', 1) AS INTEGER)::BIGINT AS speed_sum,
           TRY_CAST(split_part(cell_value, '_', 2) AS INTEGER)::BIGINT AS car_count,
           (speed_sum::FLOAT / nullif(car_count, 0)::FLOAT)::DOUBLE AS speed,
           least(greatest(floor(speed / 10), 0), 10)::INTEGER AS speed_class
    FROM cell_writes
    WHERE regexp_full_match(cell_key, '(?s)[0-9]{8}_.+')
      AND regexp_full_match(cell_field, '([01][0-9]|2[0-3])[0-5][0-9]')
      AND regexp_full_match(cell_value, '[+-]?[0-9]+_[+-]?[0-9]+')
)
WHERE year(cell_minute) BETWEEN 1970 AND 2099 AND speed_sum IS NOT NULL AND car_count > 0
