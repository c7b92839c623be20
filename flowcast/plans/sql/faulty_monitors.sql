SELECT monitor_id, count(*) AS messages, count(reason) AS unreadable_speeds,
       count(*) FILTER (speed NOT BETWEEN 0 AND 300) AS impossible_speeds,
       count(*) FILTER (abs(epoch_us(logged_at) - epoch_us(sent_at)) > 1800 * 1000000) AS wrong_clocks,
       max(logged_at) FILTER (
           reason IS NOT NULL OR speed NOT BETWEEN 0 AND 300
           OR abs(epoch_us(logged_at) - epoch_us(sent_at)) > 1800 * 1000000
       ) AS last_fault_at
FROM decoded_messages
WHERE monitor_id IS NOT NULL
GROUP BY monitor_id
HAVING last_fault_at IS NOT NULL
