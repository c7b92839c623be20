SELECT partition_no, time_bucket(INTERVAL 5 SECOND, logged_at) AS batch_start,
       count(*) AS messages, count(reason) AS invalid,
       min(offset_no) FILTER (reason IS NOT NULL) AS first_bad_offset, count(reason) = 0 AS accepted
FROM decoded_messages
GROUP BY ALL
