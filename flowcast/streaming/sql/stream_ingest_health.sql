SELECT date_trunc('minute', logged_at) + INTERVAL 1 MINUTE AS arrival_minute, count(*) AS messages,
       count(reason) AS invalid, count(DISTINCT monitor_id) FILTER (reason IS NULL) AS monitors,
       count(*) - count(sent_at) AS no_clock, max(epoch_us(logged_at) - epoch_us(sent_at)) AS max_delay_micros
FROM decoded_messages
GROUP BY ALL
