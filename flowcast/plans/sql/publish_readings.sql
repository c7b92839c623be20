SELECT reading_id, NULL::VARCHAR AS msg_key,
       printf('{"monitor_id":"%s%04d","speed":"%s%03d"}', if(monitor_no < 0, '-', ''), abs(monitor_no),
              if(speed < 0, '-', ''), abs(speed::BIGINT)) AS payload,
       make_timestamp(epoch_us(read_at)) AS sent_at
FROM speed_readings
WHERE monitor_no IS NOT NULL AND speed IS NOT NULL
