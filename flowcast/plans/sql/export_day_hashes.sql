SELECT strftime(cell_minute, '%Y%m%d_') || monitor_id AS cell_key, count(*) AS fields,
       '{' || string_agg(printf('"%s":"%d_%d"', strftime(cell_minute, '%H%M'), speed_sum, car_count), ','
                         ORDER BY cell_minute) || '}' AS document
FROM cells
GROUP BY ALL
