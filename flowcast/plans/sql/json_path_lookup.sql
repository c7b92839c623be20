SELECT upload_id, name AS monitor_id,
       CASE WHEN json_type(value) = 'ARRAY' THEN json_array_length(value)::INTEGER END AS list_size,
       CASE WHEN shape = 'speeds' THEN value ->> '$[3]' ELSE value ->> '$[0].vehicle' END AS picked
FROM upload_members
WHERE shape IN ('speeds', 'passes')
