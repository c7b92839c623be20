SELECT partition_no, count(*) AS records, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
       make_timestamp(epoch_us(max(logged_at))) AS last_logged_at
FROM (
    SELECT *, offset_no - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) - 1 AS skipped
    FROM (SELECT DISTINCT partition_no, offset_no, logged_at FROM sensor_messages)
)
GROUP BY ALL
