SELECT partition_no, offset_no, monitor_id, speed, sent_at, logged_at
FROM readings
